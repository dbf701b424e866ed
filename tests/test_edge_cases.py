"""Time zones, white space, empty deliveries and malformed lines, on invented rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ashpanel.functions import strict_int
from ashpanel.operators.importance import with_partners
from ashpanel.operators.stats import correlation_matrix, target_correlations
from ashpanel.operators.versions import latest_per_key, latest_pivot
from ashpanel.plans.ingest import validate_records, write_outcomes
from ashpanel.plans.profiling import table_profile
from ashpanel.sources import read_csv
from ashpanel.sources.tables import DEATH_RECORDS
from ashpanel.storage import PartitionedSnapshotTable


@pytest.fixture()
def new_york(spark):
    kept = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", kept)


def test_versions_and_profiles_do_not_depend_on_the_time_zone(new_york):
    # both times fall around the hour that New York skips in spring
    rows = [("a", dt.datetime(2021, 3, 14, 2, 50), 1, 10), ("a", dt.datetime(2021, 3, 14, 3, 10), 2, 20)]
    df = new_york.createDataFrame(rows, "k string, loaded_at timestamp_ntz, id long, v int")
    assert latest_per_key(df, ["k"], ["loaded_at", "id"], ["v"]).first().v == 20
    assert latest_pivot(df.withColumn("c", F.lit("x")), ["k"], "c", {"x": "x"}, ["loaded_at", "id"], "v").first().x == 20
    profile = {r.column_name: r for r in table_profile(df, "t").collect()}
    assert profile["loaded_at"].min_value == "2021-03-14 02:50:00"


def test_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t12",), (" 7\r\n",), ("1 2",)], "v string")
    assert [r.n for r in df.select(strict_int("v").alias("n")).collect()] == [12, 7, None]


def test_a_delivery_without_valid_rows_gives_an_empty_table(spark, scratch):
    row = (1, "DX1", "Name", "RG1", 2010, "ALL", "All", "All deaths", "Deaths", None, "12", 1, dt.datetime(2020, 1, 1), None)
    checked = validate_records(spark.createDataFrame([row], DEATH_RECORDS))
    assert write_outcomes(checked, scratch, ["record_id", "parsed_value"], ["record_id", "reason"]).count() == 0


def test_correlations_of_no_rows_have_all_pairs(spark):
    df = spark.createDataFrame([], "a int, b int, c int")
    assert [tuple(r)[2:] for r in correlation_matrix(df, ["a", "b", "c"]).collect()] == [(0, None)] * 3
    assert target_correlations(df, "a").count() == 3


def test_each_value_is_used_once_per_repeat(spark):
    df = spark.range(1000).withColumn("x", F.col("id"))
    pairs = with_partners(df, ["id"], ["x"], 3, 7).collect()
    for repeat in (1, 2, 3):
        mine = [(r.x, r.other_x) for r in pairs if r._repeat == repeat]
        assert sorted(o for _, o in mine) == list(range(1000)) and all(x != o for x, o in mine)


def test_a_line_with_too_many_fields_keeps_its_text(spark, scratch):
    folder = os.path.join(scratch, "file=3")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write("Year,Price,Income\n1998,1,2\n1997,1,294,5\n1996,,7\n")
    rows = {r.Year: tuple(r) for r in read_csv(spark, scratch, folder_columns=["file"]).collect()}
    assert set(rows) == {1998, 1996, None}
    row = read_csv(spark, scratch, folder_columns=["file"]).filter("Year IS NULL").first()
    assert (row.Price, row.Income, row.malformed_line, row.file) == (None, None, "1997,1,294,5", 3)


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    advised = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    kept = spark.conf.get(advised)
    spark.conf.set(advised, "64k")
    try:
        rows = spark.range(60_000).select("id", F.lit(2001).alias("year"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        table = PartitionedSnapshotTable(spark, scratch, "year")
        table.upsert(rows.repartition(8), lambda current, updates: updates, 1)
        assert len(table.read().inputFiles()) > 1 and table.read().count() == 60_000
    finally:
        spark.conf.set(advised, kept)
