"""Validation and upload parsing on invented rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from ashpanel.plans.ingest import UPLOAD_COLUMNS, repair_records, validate_records, write_outcomes
from ashpanel.sources.tables import DEATH_RECORDS, INDICATOR_UPLOADS
from ashpanel.sources.uploads import infer_upload_schema, parse_typed_lines

T0 = dt.datetime(2020, 1, 1)


def _record(rid, sex, metric, value):
    return (rid, "DX1", "Name", "RG1", 2010, "ALL", "All", "All deaths", metric, sex, value, 1, T0, None)


def test_validate_records_reasons(spark):
    # made-up deliveries, malformed on purpose for the test
    rows = [
        _record(1, "Male", "Attributable number", " 12 "),
        _record(2, "male", "Attributable number", "12"),
        _record(3, None, "Deaths", "12"),
        _record(4, "Female", "Observed number", "1,234"),
        _record(5, None, "Observed number", "-3"),
        _record(6, None, "Attributable proportion", "1.5"),
        _record(7, None, "Attributable proportion", "0.25"),
        _record(7, None, "Attributable proportion", "0.25"),
        _record(8, "Female", "Observed number", None),
    ]
    df = spark.createDataFrame(rows, DEATH_RECORDS)
    got = {r.record_id: (r.reason, r.parsed_value) for r in validate_records(df).collect()}
    assert got == {
        1: (None, 12.0),
        2: ("bad_sex", 12.0),
        3: ("bad_metric", 12.0),
        4: ("value_not_a_number", None),
        5: ("value_negative", -3.0),
        6: ("proportion_above_one", 1.5),
        7: (None, 0.25),
        8: ("value_not_a_number", None),
    }


HEADER = ",".join(
    [
        "Year",
        "Tobacco Price Index",
        "Retail Prices Index",
        "Tobacco Price Index Relative to Retail Price Index",
        "Real Households Disposable Income",
        "Affordability of Tobacco Index",
        "Household Expenditure on Tobacco",
        "Household Expenditure Total",
        "Expenditure on Tobacco as a Percentage of Expenditure",
    ]
)


def _lines(upload, texts, header=HEADER):
    out = [(upload, "DX1", "f.csv", T0, 1, header + "\r")]
    for i, text in enumerate(texts, start=2):
        out.append((upload, "DX1", "f.csv", T0, i, text + "\r"))
    return out


def test_parse_typed_lines_keeps_good_and_flags_bad(spark):
    # made-up file lines, corrupted on purpose for the test
    texts = [
        "2015,1294,387,335,196,104,19411,1152387,3",
        "1984,100,100,100,99,59,,,",
        "2014,12O4,1,1,1,1,1,1,1",
        "2013,1,294,1,1,1,1,1,1,1",
        "2012,n/a,1,1,1,1,1,1,1",
        "",
        "# comment line",
        ",1,1,1,1,1,1,1,1",
    ]
    spaced = HEADER.replace(",", ", ")
    rows = _lines(1, texts) + _lines(2, ["2011, 5, 6, 7, 8, 9, 10, 11, 12"], header=spaced)
    df = spark.createDataFrame(rows, INDICATOR_UPLOADS)
    parsed = {(r.upload_id, r.line_no): r for r in parse_typed_lines(df, UPLOAD_COLUMNS).collect()}
    assert parsed[(1, 2)].reason is None and parsed[(1, 2)].Household_Expenditure_Total == 1152387
    assert parsed[(1, 3)].reason is None and parsed[(1, 3)].Household_Expenditure_on_Tobacco is None
    assert parsed[(1, 4)].reason == "not_a_whole_number"
    assert parsed[(1, 5)].reason == "field_count"
    assert parsed[(1, 6)].reason == "not_a_whole_number"
    assert (1, 7) not in parsed and (1, 8) not in parsed
    assert parsed[(1, 9)].reason == "missing_year"
    assert parsed[(2, 2)].reason is None and parsed[(2, 2)].Tobacco_Price_Index == 5


def test_infer_upload_schema(spark):
    # a made-up file for the test
    header = "Year,Price,Ratio,Note,Empty"
    texts = ["2015,10,1.5,a,", "2014,11,2,b,", "", "2013, 12,3.25,c"]
    df = spark.createDataFrame(_lines(3, texts, header=header), INDICATOR_UPLOADS)
    got = {r.column_name: (r.position, r.inferred_type, r.empty_fields) for r in infer_upload_schema(df).collect()}
    assert got == {
        "Year": (1, "int", 0),
        "Price": (2, "string", 0),
        "Ratio": (3, "double", 0),
        "Note": (4, "string", 0),
        "Empty": (5, "string", 3),
    }


def test_ingest_writes_clean_and_quarantine_covering_every_record(spark, small_dir):
    import os

    from ashpanel.plans.ingest import ingest_death_records
    from ashpanel.sources import load

    clean = ingest_death_records(spark, small_dir)
    run = os.path.dirname(os.path.dirname(clean.inputFiles()[0].replace("file:", "")))
    quarantine = spark.read.parquet(os.path.join(run, "outcome=quarantine"))
    ids = load(spark, small_dir, "death_records").select("record_id").distinct().count()
    assert clean.count() + quarantine.count() == ids
    assert quarantine.filter("reason IS NULL").count() == 0
    assert clean.join(quarantine, "record_id").count() == 0


def test_repair_reads_spellings_and_grouped_digits_only(spark):
    # made-up deliveries, malformed on purpose for the test
    rows = [
        _record(1, " mAles\t", "Observed number", "12"),
        _record(2, "F", "Observed number", " 1,234,567.5 "),
        _record(3, "Male", "Observed number", "12,34"),
        _record(4, "NaN", "Observed number", "1,234"),
        _record(5, "", "Observed number", "5"),
        _record(6, None, "Observed number", "1234,567"),
        _record(7, None, "Attributable proportion", "1,000"),
        _record(8, None, "Observed number", "7"),
    ]
    checked = validate_records(repair_records(spark.createDataFrame(rows, DEATH_RECORDS)))
    found = {r.record_id: (r.sex, r.parsed_value, r.sex_repaired, r.value_repaired) for r in checked.where("reason IS NULL").collect()}
    assert found == {1: ("Male", 12.0, True, False), 2: ("Female", 1234567.5, True, True), 8: (None, 7.0, False, False)}


def test_repaired_records_join_the_clean_table(spark, small_dir):
    from ashpanel.plans.ingest import ingest_death_records, repair_quarantined_records

    repaired = repair_quarantined_records(spark, small_dir)
    whole = spark.read.parquet(repaired.inputFiles()[0].rsplit("/outcome=", 1)[0])
    clean = whole.where("outcome = 'clean'")
    assert clean.count() == ingest_death_records(spark, small_dir).count() + repaired.count()
    assert whole.where("outcome = 'quarantine' AND reason IS NULL").count() == 0


def test_each_row_is_checked_once_for_both_tables(spark, scratch):
    checks = spark.sparkContext.accumulator(0)

    def check(n):
        checks.add(1)
        return "odd" if n is None or n % 3 else None

    # made-up rows: some come twice, some have no id
    ids = [(n,) for n in [*range(60), 3, 4, None, None]]
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    kept = spark.conf.get(setting)
    rows = spark.createDataFrame(ids, "id long").withColumn("reason", F.udf(check, "string")("id"))
    clean = write_outcomes(rows, scratch, ["id"], ["id", "reason"])
    assert checks.value == len(ids) and spark.conf.get(setting) == kept
    assert sorted(r.id for r in clean.collect()) == sorted([*range(0, 60, 3), 3])
    written = spark.read.parquet(clean.inputFiles()[0].rsplit("/outcome=", 1)[0])
    rejected = written.where("outcome = 'quarantine'")
    assert rejected.count() == len(ids) - clean.count() and rejected.where("reason = 'odd'").count() == rejected.count()
    assert write_outcomes(rows.limit(0), scratch, ["id"], ["id", "reason"]).count() == 0
