"""The closest names by edit distance, without comparing every pair of names.

Two names at most two edits apart share a text that each becomes by deleting at most two
characters, so these deletion variants are joined by equality.  Only names that have no
partner so close are compared with all others, in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
LONGEST = 60
"""Names with more characters have too many variants; they are compared in blocks."""
BLOCKS = 64


def _without_one(texts: Column) -> Column:
    """Each text, and all that are left when one of its characters goes."""
    shorter = F.transform(
        texts, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))
    )
    return F.array_distinct(F.concat(texts, F.flatten(shorter)))


def _variants(names: DataFrame, name: str, longest: int) -> DataFrame:
    texts = F.array(F.col(name))
    for _ in range(EDITS):
        texts = _without_one(texts)
    return names.where(F.length(name) <= longest).select(name, F.explode(texts).alias("variant"))


def closest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """name, known_name, distance: for each text in ``wanted.name``, those of ``known.known_name`` with the fewest edits.

    An edit inserts, deletes or replaces one Unicode character.  Both inputs hold each text
    once.  Every wanted name has a result unless ``known`` is empty.
    """
    near = _variants(wanted, "name", LONGEST).join(_variants(known, "known_name", LONGEST + EDITS), "variant")
    near = near.select("name", "known_name").distinct()
    near = near.withColumn("distance", F.levenshtein("name", "known_name")).where(F.col("distance") <= EDITS)
    rest = wanted.join(near.select("name").distinct(), "name", "left_anti")
    blocks = known.withColumn("block", F.pmod(F.xxhash64("known_name"), F.lit(BLOCKS)).cast("int"))
    dealt = rest.select("name", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    far = dealt.join(blocks, "block").select("name", "known_name", F.levenshtein("name", "known_name").alias("distance"))
    # the least distance is found first, so that only its pairs are kept
    least = near.unionByName(far).groupBy("name").agg(F.min(F.struct("distance")).alias("least"))
    pairs = near.unionByName(far).join(least, "name")
    return pairs.where(F.col("distance") == F.col("least.distance")).select("name", "known_name", "distance")
