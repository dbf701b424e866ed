import os

from pyspark.sql import functions as F

from ashpanel.sources import load
from ashpanel.sources.csv import csv_scan, parse_csv_lines, read_csv, schema_inference


def write(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as out:
            out.write(text)


# made-up files: two column orders, a missing column, quotes, a comment, and no header at all
def test_every_field_lands_under_its_own_header(spark, scratch):
    write(
        scratch,
        a="Year, Price,Note\r\n2001,5,x\r\n\r\n# later figures\r\n2002,,\"y, z\"\r\n",
        b="Price,Year\n7,2003\n8,2004,9\nPrice,Year\n",
        c="2005,1.5\n2006,2.5\n",
        d="Year,Price,Note\n",
    )
    rows = read_csv(spark, scratch, comment="#")
    found = {tuple(r) for r in rows.select("Year", "Price", "Note", "_c0", "_c1", "malformed_line").collect()}
    assert found == {
        (2001, 5, "x", None, None, None), (2002, None, "y, z", None, None, None), (2003, 7, None, None, None, None),
        (None, None, None, 2005, 1.5, None), (None, None, None, 2006, 2.5, None), (None, None, None, None, None, "8,2004,9"),
    }
    assert {k: t for k, t in rows.dtypes} == {"Year": "int", "Price": "int", "Note": "string", "_c0": "int", "_c1": "double", "malformed_line": "string"}

    given = read_csv(spark, scratch, "Price int, Year int", comment="#").where("malformed_line IS NOT NULL OR Year > 2001").collect()
    assert {tuple(r) for r in given} == {(None, 2002, None), (7, 2003, None), (None, None, "8,2004,9")}


def test_types_and_odd_headers(spark):
    lines = ["a,a,,when,day,long,yes", "1,1e3,q,2020-01-01 10:00:00,2020-01-01,5000000000,true", "2,NaN,,,,1,FALSE", "x,1"]
    frame = spark.createDataFrame([(1, i, t) for i, t in enumerate(lines)], "file int, line int, text string")
    rows = parse_csv_lines(frame, "file", "line")
    assert rows.dtypes == [
        ("a", "int"), ("a1", "double"), ("_c2", "string"), ("when", "timestamp"), ("day", "date"), ("long", "bigint"), ("yes", "boolean"),
        ("malformed_line", "string"), ("file", "int"),
    ]
    assert [r.malformed_line for r in rows.collect() if r.malformed_line] == ["x,1"]
    assert parse_csv_lines(frame.limit(0), "file", "line").count() == 0


def test_every_uploaded_line_is_read(spark, small_dir):
    lines = load(spark, small_dir, "indicator_uploads").withColumn("text", F.regexp_replace("line", "\r$", ""))
    expected = lines.where("line_no > 1 AND trim(text) <> '' AND text NOT LIKE '#%'")
    scanned = csv_scan(spark, small_dir)
    assert scanned.groupBy("upload_id").count().exceptAll(expected.groupBy("upload_id").count()).count() == 0
    wrong = expected.where("size(split(text, ',')) <> 9").select("text")
    assert scanned.where("malformed_line IS NOT NULL").select("malformed_line").exceptAll(wrong).count() == 0
    years = expected.where("size(split(text, ',')) = 9").selectExpr("int(split(text, ',')[0])")
    assert years.exceptAll(scanned.select("Year")).count() == 0
    report = {r.column_name: r.position for r in schema_inference(spark, small_dir).collect()}
    assert report["Year"] == 1 and report["upload_id"] == 10 and len(report) == 10
