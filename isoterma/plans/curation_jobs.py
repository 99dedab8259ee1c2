"""Jobs that make stored readings fit for use, and publish them per station.

Jobs that write replace their previous output by one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.operators import cleaning, curation, documents
from isoterma.plans.tables import StationTables
from isoterma.sources.files import export_json_lines
from isoterma.sources.store import VersionedStore, shared_dir, source_key


def station_sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean difference between the paired sensors of each station."""
    return curation.station_sensor_drift(StationTables(spark, tables_dir).lecturas_paralelas)


def fill_hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature series of each station, its holes filled and marked."""
    return curation.fill_hourly_gaps(StationTables(spark, tables_dir).observaciones)


def apply_source_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's readings at the value that the source published last."""
    return curation.apply_source_corrections(cleaning.parse_raw_feed(StationTables(spark, tables_dir).datos_provisionales))


def quality_control_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored reading; store approved readings and a quarantine of the others.

    Readings are judged once; both tables are cut from the written verdicts.
    """
    t = StationTables(spark, tables_dir)
    judged = curation.quality_control_readings(t.observaciones, t.estaciones, t.sensores)
    store = VersionedStore(spark, shared_dir(spark, "quality_control_readings", source_key(tables_dir)))

    def cut(path: str, approved: bool, dropped: list[str]) -> None:
        verdicts = spark.read.parquet(f"{path.rsplit('/', 1)[0]}/veredictos")
        verdicts.where(F.col("aprobada") == approved).drop(*dropped).write.mode("errorifexists").parquet(path)

    version = store.commit_with(
        {
            "veredictos": lambda path: judged.write.mode("errorifexists").parquet(path),
            "aprobadas": lambda path: cut(path, True, ["problemas", "aprobada"]),
            "cuarentena": lambda path: cut(path, False, ["aprobada"]),
        }
    )
    return store.read("veredictos", version=version)


def publish_station_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one document per station as JSON Lines, with its place, sensors and newest readings."""
    t = StationTables(spark, tables_dir)
    published = documents.station_documents(t.estaciones, t.municipios, t.zonas, t.departamentos, t.sensores, t.observaciones)
    store = VersionedStore(spark, shared_dir(spark, "publish_station_documents", source_key(tables_dir)))
    version = store.commit_with(
        {
            "documentos": lambda path: published.write.mode("errorifexists").parquet(path),
            "json": lambda path: export_json_lines(spark.read.parquet(f"{path.rsplit('/', 1)[0]}/documentos"), path),
        }
    )
    return store.read("documentos", version=version)


def consolidate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings of all three sources as one table, replacing the previous one."""
    t = StationTables(spark, tables_dir)
    combined = curation.consolidate_readings(t.observaciones, cleaning.parse_raw_feed(t.datos_provisionales), documents.judge_documents(t.mediciones_json))
    store = VersionedStore(spark, shared_dir(spark, "consolidate_readings", source_key(tables_dir)))
    version = store.commit_with({"lecturas": lambda path: combined.write.mode("errorifexists").parquet(path)})
    return store.read("lecturas", version=version)
