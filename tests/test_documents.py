"""Document parsing, migration and the file round trips."""

from __future__ import annotations

import datetime as dt

from isoterma import schemas
from isoterma.operators import documents
from isoterma.plans import document_jobs, load_jobs
from tests.conftest import rows


def test_read_json_documents_types_each_field(spark):
    # Made-up documents: escaped unit, extra field, number as station code.
    docs = [
        (1, '{"codigo":7,"estacion_codigo":"0011000017","sensor_codigo":"0045","valor":21,"unidad_medida":" \\u00b0C ","fecha":"2024-03-11T13:05:00Z","calidad":"B"}'),
        (2, '{"codigo":"8","estacion_codigo":11000017,"valor":"21.5","fecha":"2024-03-11 13:05:00"}'),
    ]
    t = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, "lote.json", t, d) for i, d in docs], schemas.MEDICIONES_JSON)
    got = {r.doc_id: r for r in documents.read_json_documents(df).collect()}
    a, b = got[1], got[2]
    assert (a.codigo, a.estacion_codigo, a.valor, a.unidad_medida, list(a.campos_extra)) == (7, "0011000017", 21.0, " °C ", ["calidad"])
    assert (b.codigo, b.estacion_codigo, b.sensor_codigo, b.valor, list(b.campos_extra)) == (None, None, None, None, [])
    assert a.fecha == b.fecha


def test_migration_keeps_every_reading_and_nulls_missing_parents(spark, small_dir):
    migrated = document_jobs.migrate_to_documents(spark, small_dir)
    obs = spark.read.parquet(f"{small_dir}/observaciones.parquet")
    assert migrated.count() == obs.count()
    assert migrated.where("estacion_id IS NULL OR sensor_id IS NULL").count() == 0
    recon = document_jobs.reconcile_migration(spark, small_dir)
    assert recon.where("NOT iguales").count() == 0
    stations = spark.createDataFrame([("0011000017", "LA PLAYA", 999, 6.2, -75.5)], schemas.ESTACIONES)
    munis = spark.createDataFrame([(1, "MEDELLÍN", 1, 1)], schemas.MUNICIPIOS)
    assert documents.migrate_stations(stations, munis).first().municipio_id is None


def test_exports_read_back_unchanged(spark, small_dir):
    stations = spark.read.parquet(f"{small_dir}/estaciones.parquet")
    assert rows(load_jobs.export_dimension_csv(spark, small_dir)) == rows(stations)
    exported = document_jobs.export_documents(spark, small_dir)
    assert exported.count() == spark.read.parquet(f"{small_dir}/observaciones.parquet").count()
    assert exported.where("fecha NOT RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'").count() == 0


def test_timeseries_collection_is_replaced_not_appended(spark, small_dir):
    first = document_jobs.write_timeseries_collection(spark, small_dir).count()
    second = document_jobs.write_timeseries_collection(spark, small_dir).count()
    assert first == second == spark.read.parquet(f"{small_dir}/observaciones.parquet").count()
