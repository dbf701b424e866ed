import pytest
from pyspark.sql import functions as F

from ashpanel.plans import comparisons, comparisons_sql, models
from ashpanel.plans.ingest import ingest_death_records, ingest_indicator_uploads, validate_records
from ashpanel.sources import load
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["indicator_revision_log", "indicator_upload_vs_readings"])
def test_jobs_equal_their_sql(spark, data_root, folder, job):
    data = f"{data_root}/{folder}"
    found = rows_of(getattr(comparisons, job)(spark, data))
    assert found and found == duck_rows(data, getattr(comparisons_sql, f"{job.upper()}_SQL"))


def test_quarantine_summary_adds_up_to_both_quarantines(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = comparisons.quarantine_summary(spark, data).groupBy("source").agg(F.sum("failed_rows").alias("n"))
    found = {r.source: r.n for r in found.collect()}
    rejected = {}
    for source, clean in (("death_records", ingest_death_records), ("indicator_uploads", ingest_indicator_uploads)):
        files = clean(spark, data).inputFiles()
        run = files[0].rsplit("/outcome=", 1)[0]
        rejected[source] = spark.read.parquet(run).where("outcome = 'quarantine'").count()
    assert found == rejected and min(found.values()) > 0
    assert rejected["death_records"] == validate_records(load(spark, data, "death_records")).where("reason IS NOT NULL").count()


def test_estimates_follow_the_linear_fit(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = comparisons.estimate_missing_deaths(spark, data)
    scored = models.linear_predictions(spark, data)
    assert found.count() > 0 and found.join(scored, ["Area_Code", "Year"]).count() == 0
    low, high = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert found.where(~F.col("prediction").between(low - (high - low), high + (high - low))).count() == 0
