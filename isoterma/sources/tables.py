"""Scans of a station-model table folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read passes the table's explicit schema, so codes keep their leading
zeros and times keep their types whatever the files say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isoterma import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
