"""Typed readers for the input tables.

Each table is read with a declared schema, so no inference pass runs and a
delivery with a drifted type fails at read time instead of deep in a job.
Only the columns a plan uses are read: Spark prunes the Parquet scan to them
and pushes row filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps are stored without a time zone and read as such (no shift by session zone).
_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Published figures, one per row, in long format (area x year x cause x metric x sex).
DEATH_RECORDS = _schema(
    ("record_id", _L), ("area_code", _S), ("area_name", _S), ("region_code", _S), ("year", _I),
    ("icd10_code", _S), ("icd10_diagnosis", _S), ("diagnosis_type", _S), ("metric", _S),
    ("sex", _S), ("value", _S), ("batch_id", _L), ("loaded_at", _TS), ("note", _S),
)

# The eight yearly indicators, in delivery order.
INDICATOR_COLUMNS = [
    "tobacco_price_index",
    "retail_prices_index",
    "tobacco_price_index_relative_to_retail_price_index",
    "real_households_disposable_income",
    "affordability_of_tobacco_index",
    "household_expenditure_on_tobacco",
    "household_expenditure_total",
    "expenditure_on_tobacco_as_a_percentage_of_expenditure",
]

INDICATOR_READINGS = _schema(
    ("reading_id", _L), ("area_code", _S), ("year", _I),
    *[(name, _I) for name in INDICATOR_COLUMNS],
    ("published_at", _TS),
)

INDICATOR_UPLOADS = _schema(
    ("upload_id", _L), ("area_code", _S), ("file_name", _S), ("received_at", _TS),
    ("line_no", _I), ("line", _S),
)

DELIVERY_BATCHES = _schema(
    ("batch_id", _L), ("source_file", _S), ("received_at", _TS), ("declared_rows", _L), ("status", _S),
)

AREAS = _schema(
    ("area_id", _L), ("area_code", _S), ("area_name", _S), ("region_code", _S), ("area_type", _S),
    ("population", _L), ("first_year", _I),
)

REGIONS = _schema(("region_code", _S), ("region_name", _S), ("country_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "death_records": DEATH_RECORDS,
    "indicator_readings": INDICATOR_READINGS,
    "indicator_uploads": INDICATOR_UPLOADS,
    "delivery_batches": DELIVERY_BATCHES,
    "areas": AREAS,
    "regions": REGIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the table ``name`` (a Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
