"""Figure parsing agrees with a plain-Python reading on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ashpanel.functions import coerce_count, is_decimal_text, lenient_long, strict_int

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def plain_reading(text):
    """(strict int or None, lenient bigint) by the documented rules."""
    if text is None:
        return None, 0
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None, 0
    whole = int(t.split(".")[0])
    strict = whole if -(2**31) <= whole < 2**31 else None
    lenient = whole if -(2**63) <= whole < 2**63 else 0
    return strict, lenient


pieces = st.sampled_from(["", " ", "  ", "+", "-", ".", ",", "0", "7", "12", "2147483648", "99999999999", "*", "n/a", "1e3"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join), st.integers().map(str))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_a_plain_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        strict_int("v").alias("s"), lenient_long("v").alias("l"), coerce_count("v").alias("c"), is_decimal_text("v").alias("d")
    ).collect()
    for v, r in zip(values, rows):
        strict, lenient = plain_reading(v)
        assert r.s == strict, v
        assert r.l == lenient, v
        assert r.c == (strict if strict is not None else 0), v
        assert r.d == (v is not None and bool(DECIMAL.fullmatch(v.strip(" ")))), v
