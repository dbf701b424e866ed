"""The training corpus pipeline: from raw documents to a mix ready for training.

Each stage takes the documents its predecessor kept, writes what it keeps, and the next
one reads that, so a failed run loses one stage at most.  ``run`` applies all stages to a
folder's documents; the stages can also be used one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.llm import decontamination, language_id, mixing, personal_data, shingle_join
from ashpanel.storage import table_location, write_run_table


def key() -> Column:
    """What documents are told apart by: the doc_id, or where it is null a hash of the text above all ids."""
    return F.expr("coalesce(doc_id, 4611686018427387904 + shiftrightunsigned(xxhash64(text), 2))")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters.

    The model learns from the documents' own ``lang`` column; without any label it can
    tell no language, and then only texts without letters go.
    """
    table = language_id.fit(docs)
    if not table.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    named = language_id.identify(docs.withColumn("labelled", F.struct(*docs.columns)), table)
    return named.where(F.col("lang_pred") != language_id.UNDETERMINED).select("labelled.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near copies.

    Rows that repeat a doc_id and text count as copies.  Of a group with and without
    doc_ids one with a doc_id stays.
    """
    groups = shingle_join.near_duplicates(docs.select(key().alias("doc_id"), "text"), table_location(spark, "pipeline_shingles", data_dir))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_document_key")).distinct()
    return docs.join(kept, key() == F.col("kept_document_key"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents, with a doc_id or without, that hold a benchmark item, verbatim or re-worded."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs.select(key().alias("doc_id"), "text"), benchmark)
    leaks = leaks.select(F.col("doc_id").alias("leaking_document_key")).distinct()
    return docs.join(leaks, key() == F.col("leaking_document_key"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind; n_chars follows the new text."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each once, with the slots of the mix that its words fill.

    ``taken`` is how many words the mix takes, repeats counted; ``slots`` lists slot,
    first_word and end_word (exclusive).  Rows that share a doc_id share these; rows without
    one are mixed like all others.
    """
    mix = mixing.mix_sources(docs.select(key().alias("doc_id"), "source", "text"), table_location(spark, "pipeline_mix", data_dir), mixing.WEIGHTS)
    place = F.struct("slot", "first_word", "end_word")
    taken = mix.pieces.groupBy(F.col("doc_id").alias("mixed_document_key")).agg(
        F.sum(F.col("end_word") - F.col("first_word")).alias("taken"), F.sort_array(F.collect_list(place)).alias("slots")
    )
    return docs.drop("taken", "slots").join(taken, key() == F.col("mixed_document_key")).drop("mixed_document_key")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``data_dir``; each stage's result is a table of its own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_run_table(stage(spark, docs, data_dir), table_location(spark, f"pipeline/{name}", data_dir))
    return docs
