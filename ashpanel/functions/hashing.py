"""Repeatable train/test assignment from a hash of each row's key.

A row's place is ``u``: the first 8 hex digits of ``md5('<seed>:<k1>:<k2>...')``
read as an unsigned integer and divided by 2^32.  It depends only on the key,
so it is the same on any number of partitions, in any row order, and in any
engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fraction(seed: int, *keys: Column | str) -> Column:
    """The row's place u in [0, 1) from the MD5 of '<seed>:<key1>:<key2>...'."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(fraction: Column, train_share: float = 0.6) -> Column:
    """'train' when the place is below ``train_share``, else 'test'."""
    return F.when(fraction < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
