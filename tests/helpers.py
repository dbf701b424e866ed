import math
from decimal import Decimal

import duckdb

TABLES = ["death_records", "indicator_readings", "indicator_uploads", "delivery_batches", "areas", "regions"]


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df):
    return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return sorted(repr(tuple(norm(v) for v in r)) for r in con.execute(sql).fetchall())
