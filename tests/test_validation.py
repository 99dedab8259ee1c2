"""Each model and document rule with a passing and a failing row."""

from __future__ import annotations

import datetime as dt
import glob
import re

import pytest

from isoterma import schemas
from isoterma.operators import validation
from isoterma.operators.validation import ModelTables, ModelViolation
from isoterma.plans import load_jobs, validation_jobs
from isoterma.sources.store import VersionedStore, shared_dir, source_key
from tests.conftest import rows


@pytest.fixture()
def model(spark):
    # Made-up model tables: one good row per table plus one row breaking each rule.
    deps = spark.createDataFrame([(1, "ANTIOQUIA"), (2, "ANTIOQUIA"), (None, "X" * 101)], schemas.DEPARTAMENTOS)
    zones = spark.createDataFrame([(1, "CAUCA")], schemas.ZONAS)
    munis = spark.createDataFrame([(1, "MEDELLÍN", 1, 1), (2, "BELLO", 1, 9)], schemas.MUNICIPIOS)
    stations = spark.createDataFrame(
        [("0011000017", "LA PLAYA", 1, 6.2, -75.5), ("0011000018", "LP", 7, 6.2, -75.5), ("00110000190", "C", 1, 91.0, 0.0)],
        schemas.ESTACIONES,
    )
    sensors = spark.createDataFrame([("0045", "TEMPERATURA")], schemas.SENSORES)
    t = dt.datetime(2024, 3, 1, 7)
    obs = spark.createDataFrame(
        [(1, "0011000017", "0045", 20.5, "°C", t), (1, "0099", "0045", -50.01, "C", t), (2, "0011000017", "0046", 100.0, "°C", None)],
        schemas.OBSERVACIONES,
    )
    return ModelTables(deps, zones, munis, stations, sensors, obs)


def test_relational_report_lists_every_broken_rule(model):
    report = {(r.tabla, r.regla, r.columnas, r.valor, r.filas) for r in validation.validate_relational_model(model).collect()}
    assert report == {
        ("departamentos", "not_null", "id", None, 1),
        ("departamentos", "max_length", "nombre", "X" * 101, 1),
        ("departamentos", "primary_key", "id", None, 1),
        ("departamentos", "unique", "nombre", "ANTIOQUIA", 2),
        ("estaciones", "max_length", "id", "00110000190", 1),
        ("estaciones", "unique", "latitud,longitud", "6.2|-75.5", 2),
        ("estaciones", "foreign_key", "municipio_id", "7", 1),
        ("municipios", "foreign_key", "zona_id", "9", 1),
        ("observaciones", "not_null", "fecha", None, 1),
        ("observaciones", "primary_key", "id", "1", 2),
        ("observaciones", "foreign_key", "estacion_id", "0099", 1),
        ("observaciones", "foreign_key", "sensor_id", "0046", 1),
    }


def test_strict_mode_raises_before_anything_is_written(model):
    with pytest.raises(ModelViolation):
        validation.validate_relational_model(model, strict=True)


def test_min_length_and_inclusive_ranges(model):
    assert rows(validation.check_min_length(model)) == [("estaciones", "nombre", "C", 1), ("estaciones", "nombre", "LP", 1), ("observaciones", "unidad_medida", "C", 1)]
    assert rows(validation.check_value_ranges(model)) == [("estaciones", "00110000190", "latitud", 91.0), ("observaciones", "1", "valor", -50.01)]


def test_document_rules(spark):
    # Made-up raw reading documents, some of them deliberately malformed.
    docs = [
        (1, '{"codigo": 1, "estacion_codigo": "0011000017", "sensor_codigo": "0045", "valor": 20.5, "unidad_medida": "°C", "fecha": "2024-03-01T07:00:00Z"}'),
        (2, '{"codigo": 2, "estacion_codigo": 11000017, "sensor_codigo": "0045", "valor": "20.5", "unidad_medida": "C", "fecha": "2024-03-01 07:00:00", "calidad": 1}'),
        (3, '{"codigo": 3, "sensor_codigo": "0045", "valor": null, "unidad_medida": "°C", "fecha": "ayer"}'),
        (4, '{"codigo": 4.0, "estacion_codigo": "0011000017", "sensor_codigo": "0045", "valor": 120, "unidad_medida": "°C", "fecha": "2024-02-30T07:00:00Z"}'),
    ]
    t = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, "lote_20240302_01.json", t, d) for i, d in docs], schemas.MEDICIONES_JSON)
    verdict = {r.doc_id: (r.valido, list(r.reglas)) for r in validation.validate_reading_documents(df).collect()}
    assert verdict == {
        1: (True, []),
        2: (False, ["longitud:unidad_medida", "tipo:estacion_codigo", "tipo:valor"]),
        3: (False, ["requerido:estacion_codigo", "tipo:fecha", "tipo:valor"]),
        4: (False, ["rango:valor", "tipo:codigo", "tipo:fecha"]),
    }
    assert rows(validation.check_required_fields(df)) == [(3, "estacion_codigo")]
    types = rows(validation.check_field_types(df))
    assert (3, "valor", "null") in types and (2, "estacion_codigo", "integer") in types and (4, "codigo", "decimal") in types


def test_values_over_their_limit_are_counted_in_one_scan(spark):
    df = spark.createDataFrame([("abcd", "x"), ("abcd", "xyz"), ("a", None)], "p string, q string")
    rules = [validation.Rule("t", "max_length", (c,), limit=n) for c, n in (("p", 3), ("q", 2))]
    found = validation.rule_violations({"t": df}, rules)
    assert {tuple(r) for r in found.collect()} == {("t", "max_length", "p", "abcd", 2), ("t", "max_length", "q", "xyz", 1)}


def test_the_report_scans_the_readings_twice(spark, small_dir):
    plan = validation_jobs.validate_relational_model(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[id#\w+,estacion_id#", plan)) == 2


def test_a_strict_load_writes_nothing_when_keys_are_broken(spark, tmp_path):
    # Made-up feed: two codes share a position, which a station key must not.
    def row(code, time, value=20.0):
        return (code, "0068", time, value, f"STATION {code}", "D", "M", "Z", 6.0, -75.0, "TEMPERATURA", "°C", dt.datetime(2024, 3, 2))

    feed = [row("01", "03/01/2024 10:00:00 AM"), row("02", "03/01/2024 10:00:00 AM"), row("02", "03/01/2024 10:00:00 AM", None)]
    spark.createDataFrame(feed, schemas.RAW_FEED).write.parquet(f"{tmp_path}/datos_provisionales.parquet")
    before = set(glob.glob(f"{shared_dir(spark, 'normalize_feed')}/*/*"))
    with pytest.raises(ModelViolation):
        load_jobs.normalize_feed(spark, str(tmp_path), strict=True)
    assert set(glob.glob(f"{shared_dir(spark, 'normalize_feed')}/*/*")) == before
    counts = {r.tabla: r.filas for r in load_jobs.normalize_feed(spark, str(tmp_path)).collect()}
    assert counts == {"departamentos": 1, "zonas": 1, "municipios": 1, "estaciones": 2, "sensores": 1, "observaciones": 2, "rechazadas": 1}
    store = VersionedStore(spark, shared_dir(spark, "normalize_feed", source_key(str(tmp_path))))
    assert [tuple(r) for r in store.read("violaciones").collect()] == [("estaciones", "unique", "latitud,longitud", "6.0|-75.0", 2)]


def test_an_empty_feed_loads_as_empty_tables(spark, tmp_path):
    spark.createDataFrame([], schemas.RAW_FEED).write.parquet(f"{tmp_path}/datos_provisionales.parquet")
    assert [r.filas for r in load_jobs.normalize_feed(spark, str(tmp_path)).collect()] == [0] * 7
