"""Readers: the Parquet input tables, CSV files, and uploaded CSV text."""

from ashpanel.sources.tables import SCHEMAS, load
from ashpanel.sources.csv import read_csv, schema_report

__all__ = ["SCHEMAS", "load", "read_csv", "schema_report"]
