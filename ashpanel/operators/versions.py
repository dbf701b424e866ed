"""Latest version per key, for tables that receive revisions.

A published figure can be delivered again (an exact copy, same id) or revised
(a new id, a later load time, another value).  ``latest_per_key`` keeps, for
each key, the row with the greatest ordering tuple, such as
``(loaded_at, record_id)``: latest load wins, ties go to the larger id.

The plan is one aggregation per key.  Spark runs it in two steps, a partial
aggregate on each input partition and a final one after the shuffle, so a
key that holds a large share of all rows is collapsed to one row per
partition before anything moves.  No window sorts a whole key group inside
one task.  When every carried column is fixed-width, the ordering
``(timestamp, id)`` is packed into one decimal and each column is taken with
``max_by``: the buffers stay fixed-width and Spark hash-aggregates.  Text
payloads use ``max(struct(order..., payload...))``, which Spark runs as a
sort-based aggregation that spills to disk when it must.

Counting versions (distinct ids per key) adds one more aggregation: exact
copies (rows sharing an id, which deliveries promise are identical) are first
removed by a hash-based ``distinct``, and the remaining rows are counted per
key.  Both steps share one shuffle by key; a key has as many rows as deliveries
of one figure, so no key is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    versions_of: str | None = None,
    versions_name: str = "versions",
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Returns ``keys``, ``order`` and ``carry`` columns; when ``versions_of``
    is given, also ``versions_name``, the number of distinct values of that
    column for the key (an int).  Null key values form a group of their own.
    """
    keys = list(keys)
    fields = list(dict.fromkeys([*order, *carry]))
    source = df
    if versions_of is not None:
        # copies share an id and are identical, so a hash-based distinct over the
        # used columns removes them; counting the remaining rows per key then
        # counts distinct ids.  Partitioned by key first, both need one shuffle
        source = df.select(*keys, *dict.fromkeys([versions_of, *fields])).repartition(*keys).distinct()
    extra_aggs = [F.count(F.lit(1)).cast("int").alias(versions_name)] if versions_of else []
    extra = [F.col(versions_name)] if versions_of else []
    if all(_packable(df, order, c) for c in fields):
        # every field is fixed-width: one max_by per field over a packed order
        # keeps the aggregation buffer fixed-width, so Spark hash-aggregates
        source = source.withColumn("_order", packed_order(*order, zoned=_zoned(df, order)))
        aggs = [F.max_by(F.col(c), F.col("_order")).alias(c) for c in fields]
        out = source.groupBy(*keys).agg(*aggs, *extra_aggs)
        return out.select(*keys, *fields, *extra)
    payload = F.struct(*[F.col(c) for c in fields]).alias("_latest")
    out = source.groupBy(*keys).agg(F.max(payload).alias("_latest"), *extra_aggs)
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in fields], *extra)


# A packed ordering key: microseconds since 1970 shifted by this offset (covers
# about +-9,500 years), times ID_SPAN, plus the id shifted to be non-negative.
# Both parts stay non-negative and the result stays below 10^38, so the key
# is a decimal(38,0) that orders exactly like (timestamp, id).
MICROS_OFFSET = 300_000_000_000_000_000
ID_OFFSET = 9_223_372_036_854_775_808
ID_SPAN = 20_000_000_000_000_000_000
_KEY_TYPE = T.DecimalType(38, 0)
_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def packed_order(ts: str, ident: str, zoned: bool = False) -> Column:
    """One decimal(38,0) that sorts exactly like the pair (ts, ident).

    Aggregating ``max_by(value, packed_order(...))`` keeps a fixed-width
    buffer, so Spark can use hash aggregation (with map-side combine) where
    ``max(struct(ts, ident, value))`` would need a sort-based one.  ``zoned``
    tells that ``ts`` is an instant (TIMESTAMP) rather than a wall-clock time
    (TIMESTAMP_NTZ); neither reading depends on the session time zone.
    """
    if zoned:
        seconds = F.col(ts).cast("decimal(20, 6)")
    else:
        seconds = (F.col(ts) - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("interval second").cast("decimal(18, 6)")
    micros = (seconds * F.lit(1_000_000)).cast("long")
    high = (micros + F.lit(MICROS_OFFSET)).cast(_KEY_TYPE) * F.lit(Decimal(ID_SPAN)).cast(_KEY_TYPE)
    low = F.col(ident).cast(_KEY_TYPE) + F.lit(Decimal(ID_OFFSET)).cast(_KEY_TYPE)
    return (high + low).cast(_KEY_TYPE)


def _zoned(df: DataFrame, order: Sequence[str]) -> bool:
    return isinstance(df.schema[order[0]].dataType, T.TimestampType)


def _packable(df: DataFrame, order: Sequence[str], value: str) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return (
        len(order) == 2
        and isinstance(types.get(order[0]), (T.TimestampType, T.TimestampNTZType))
        and isinstance(types.get(order[1]), (T.IntegerType, T.LongType))
        and isinstance(types.get(value), _FIXED_WIDTH)
    )


def latest_pivot(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    names: dict[str | None, str],
    order: Sequence[str],
    value: str,
    keep_order: bool = False,
) -> DataFrame:
    """Latest version per ``keys + [category]``, widened to one column per category.

    Equivalent to ``latest_per_key`` on ``keys + [category]`` followed by a
    pivot on ``category``, but done in a single aggregation (one shuffle):
    for each category value it keeps the value of the row with the greatest
    ``order`` tuple among that category's rows.  Output: ``keys``, one column
    per entry of ``names`` holding the latest value (null when the category
    has no row), and for each a boolean ``_has_<name>`` telling whether the
    category had any row.

    When the order is (timestamp, integer id) and the value is fixed-width,
    the order is packed into one decimal and the plan is a hash aggregation;
    otherwise ``max(struct(order..., value))`` is kept per category.

    ``order`` may also be one column made by ``packed_order``.  With
    ``keep_order`` the packed order of each kept row is returned as
    ``_order_<name>``, so that the result can be merged with later rows.
    """
    keys = list(keys)
    ready = len(order) == 1 and df.schema[order[0]].dataType == _KEY_TYPE
    packed = ready or _packable(df, order, value)
    if keep_order and not packed:
        raise ValueError("only a packed order can be kept")
    source = df
    if packed:
        source = df.withColumn("_order", F.col(order[0]) if ready else packed_order(*order, zoned=_zoned(df, order)))
    aggs = []
    wanted = F.lit(False)
    for cat, name in names.items():
        # a None category selects the rows where the category is null
        hit = F.col(category).isNull() if cat is None else (F.col(category) == F.lit(cat))
        wanted = wanted | hit
        if packed:
            aggs.append(F.max_by(F.when(hit, F.col(value)), F.when(hit, F.col("_order"))).alias(f"_value_{name}"))
            aggs.append(F.max(F.when(hit, F.col("_order"))).alias(f"_seen_{name}"))
        else:
            payload = F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))
            aggs.append(F.max(F.when(hit, payload)).alias(f"_latest_{name}"))
    out = source.filter(wanted).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in names.values():
        if packed:
            cols.append(F.col(f"_value_{name}").alias(name))
            cols.append(F.col(f"_seen_{name}").isNotNull().alias(f"_has_{name}"))
            if keep_order:
                cols.append(F.col(f"_seen_{name}").alias(f"_order_{name}"))
        else:
            latest = F.col(f"_latest_{name}")
            cols.append(latest["_value"].alias(name))
            cols.append(latest.isNotNull().alias(f"_has_{name}"))
    return out.select(*cols)


def upsert_latest(
    current: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    versions: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``current`` by key: the greatest ``order`` tuple wins.

    Both frames have the same columns.  A key's row is replaced only by a row
    that sorts later, so replaying an update, or applying one with older rows,
    changes nothing.  ``versions`` (a count of distinct ids) keeps the larger
    of the two counts, which is exact when each side counts all versions it
    has seen of the key.  One aggregation, partially applied before its
    shuffle.
    """
    if current is None:
        return updates
    cols = updates.columns
    merged = current.select(*cols).unionByName(updates.select(*cols))
    fields = [*order, *[c for c in cols if c not in keys and c not in order and c != versions]]
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")]
    if versions:
        aggs.append(F.max(versions).alias(versions))
    out = merged.groupBy(*keys).agg(*aggs)
    return out.select(
        *[F.col(c) if (c in keys or c == versions) else F.col("_latest")[c].alias(c) for c in cols]
    )
