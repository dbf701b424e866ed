"""As-of join: each event beside the version that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    events: DataFrame, event_time: str, versions: DataFrame, version_order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """``events`` with the columns of the latest of ``versions`` that is not after ``event_time``.

    Versions belong to events with equal ``keys``.  ``version_order`` starts with a
    version's time; its further columns break ties, the greater one wins.  Events that no
    version precedes stay, with nulls.

    Each version holds until the next one of its key, so an event meets one version at
    most and the join multiplies no rows.  A key with very many events is split over tasks
    by adaptive execution; only versions of one key are sorted together.  The versions are
    hashed in each task, so the events, of which there are far more, are not sorted.
    """
    time = version_order[0]
    following = F.lead(time).over(Window.partitionBy(*keys).orderBy(*version_order))
    held = versions.withColumn("held_until", following).withColumnsRenamed({k: f"version_{k}" for k in keys})
    same = [F.col(k) == F.col(f"version_{k}") for k in keys]
    holds = (F.col(event_time) >= F.col(time)) & (F.col("held_until").isNull() | (F.col(event_time) < F.col("held_until")))
    joined = events.join(held.hint("shuffle_hash"), [*same, holds], "left")
    return joined.drop("held_until", *[f"version_{k}" for k in keys])
