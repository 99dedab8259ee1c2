"""Document collections and readings kept by month. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.functions.ids import document_id
from isoterma.plans import analysis_jobs, document_jobs
from isoterma.plans.tables import timeseries_collection
from tests.test_merge import fact, feed_row, tables

__all__ = ["tables"]

STATION = "0000000001"


@pytest.fixture
def model(spark, tables):
    folder = tables([fact(1, 20.0, 1), fact(2, 21.0, 2), fact(3, 22.0, 2, 3)], [feed_row(23.0, 2, 4)])
    for name, row in {
        "departamentos": (1, "D"),
        "zonas": (1, "Z"),
        "municipios": (1, "M", 1, 1),
        "sensores": ("0068", "TEMPERATURA"),
        "estaciones": ("0000000009", "OTHER", 1, 5.0, -74.0),
    }.items():
        spark.createDataFrame([row], schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder, tables


def written_months(table):
    latest = table.latest()
    return {p for p, v in latest["months"].items() if v == latest["version"]}


def test_a_migration_writes_only_changed_months(spark, model):
    folder, change = model
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        change([fact(1, 20.0, 1), (2, STATION, "0068", 21.0, "°C", dt.datetime(2024, 3, 1, 2))])
        assert document_jobs.migrate_to_documents(spark, folder).count() == 2
        readings = document_jobs.DocumentCollections(spark, folder).readings
        assert written_months(readings) == {"mes=2024-01-01", "mes=2024-03-01"}
        change([fact(1, 20.0, 1), (2, STATION, "0068", 21.0, "°C", dt.datetime(2024, 3, 1, 2)), fact(3, 1.0, 4)])
        assert document_jobs.migrate_to_documents(spark, folder).count() == 3
        assert written_months(readings) == {"mes=2024-04-01"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_refresh_adds_the_feeds_readings_and_stations(spark, model):
    folder, _ = model
    before = {r._id: r for r in document_jobs.migrate_to_documents(spark, folder).collect()}
    assert {r.estacion_id for r in before.values()} == {None}
    after = {r._id: r for r in document_jobs.refresh_document_collections(spark, folder).collect()}
    ids = spark.range(1).select(document_id("estaciones", F.lit(STATION)), document_id("observaciones", F.lit("4"))).first()
    assert {r.estacion_id for r in after.values()} == {ids[0]}
    assert after.keys() == before.keys() | {ids[1]} and after[ids[1]].valor == 23.0
    version = document_jobs.DocumentCollections(spark, folder).readings.latest()["version"]
    assert document_jobs.refresh_document_collections(spark, folder).count() == 4
    assert document_jobs.DocumentCollections(spark, folder).readings.latest()["version"] == version
    assert document_jobs.migrate_to_documents(spark, folder).count() == 3


def test_newest_readings_come_from_the_newest_months(spark, model):
    folder, _ = model

    def newest(n):
        return [(r.fecha.month, r.fecha.day) for r in analysis_jobs.latest_readings(spark, folder, STATION, n).collect()]

    direct = [newest(n) for n in (1, 2, 3, 9)]
    assert direct == [[(2, 3)], [(2, 3), (2, 1)], [(2, 3), (2, 1), (1, 1)], [(2, 3), (2, 1), (1, 1)]]
    assert document_jobs.write_timeseries_collection(spark, folder).count() == 3
    assert [newest(n) for n in (1, 2, 3, 9)] == direct
    files = timeseries_collection(spark, folder).newest(F.lit(True), 2).inputFiles()
    assert files and all("mes=2024-02-01" in f for f in files)
