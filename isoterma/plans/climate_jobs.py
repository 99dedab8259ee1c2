"""Jobs that publish climate products from the stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.operators import analysis, climate, curation, neighbours
from isoterma.plans.tables import StationTables
from isoterma.sources.store import VersionedStore, ensure_checkpoint_dir, shared_dir, source_key


def heat_and_cold_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves and cold spells of every station."""
    return climate.heat_and_cold_spells(StationTables(spark, tables_dir).observaciones)


def monthly_climate_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly bulletin from readings that break no quality rule, replacing the previous one."""
    t = StationTables(spark, tables_dir)
    trusted = curation.quality_control_readings(t.observaciones, t.estaciones, t.sensores).where("aprobada")
    bulletin = climate.monthly_climate_bulletin(trusted, analysis.station_location(t.estaciones, t.municipios, t.zonas, t.departamentos))
    store = VersionedStore(spark, shared_dir(spark, "monthly_climate_bulletin", source_key(tables_dir)))
    version = store.commit_with({"boletin": lambda path: bulletin.write.mode("errorifexists").parquet(path)})
    return store.read("boletin", version=version)


def forecast_station_temperatures(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """Forecast of every station for the week from ``start`` on."""
    return climate.forecast_station_temperatures(StationTables(spark, tables_dir).observaciones, start)


def compare_neighbouring_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a station departs from the five nearest stations that report."""
    ensure_checkpoint_dir(spark)
    t = StationTables(spark, tables_dir)
    # Hours are far fewer than readings and are needed twice.
    hours = neighbours.hourly_temperatures(t.observaciones).checkpoint()
    reporting = t.estaciones.join(hours.select(F.col("estacion_id").alias("id")).distinct(), "id", "left_semi")
    return neighbours.compare_neighbouring_stations(hours, neighbours.nearest_stations(reporting).checkpoint())
