"""Lazy access to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.sources.monthly import MonthlyTable
from isoterma.sources.store import files_state, shared_dir, source_key
from isoterma.sources.tables import read_table, table_path


class StationTables:
    """Tables of a station-model folder, each read on first use with its schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def timeseries_collection(spark: SparkSession, tables_dir: str) -> MonthlyTable:
    """The folder's readings stored by month, as far as they have been written."""
    return MonthlyTable(spark, shared_dir(spark, "timeseries", source_key(tables_dir)), schemas.OBSERVACIONES)


def newest_readings(spark: SparkSession, tables_dir: str, station: str, n: int) -> DataFrame:
    """Readings of a station that include its ``n`` newest.

    If the readings are stored by month and up to date, only the newest months
    are read, usually one; else the whole table is.
    """
    of_station = F.col("estacion_id") == station
    stored = timeseries_collection(spark, tables_dir)
    latest = stored.latest()
    if latest and latest["covers"] == files_state(spark, table_path(tables_dir, "observaciones")):
        return stored.newest(of_station, n)
    return read_table(spark, tables_dir, "observaciones").where(of_station)
