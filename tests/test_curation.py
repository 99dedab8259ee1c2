"""Corrections, quality rules, sensor pairs, filled series and published documents, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from isoterma import schemas
from isoterma.operators import curation, documents
from isoterma.operators.validation import ModelViolation
from isoterma.plans import curation_jobs, document_jobs
from tests.conftest import rows


def at(hour, minute=0, day=1, month=3):
    return dt.datetime(2024, month, day, hour, minute)


def facts(spark, *readings):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(readings, 1)], schemas.OBSERVACIONES)


def test_sensor_drift_compares_only_shared_instants(spark):
    found = curation.station_sensor_drift(
        facts(
            spark,
            ("A", "1", 10.0, "°C", at(0)), ("A", "2", 11.0, "°C", at(0)), ("A", "2", 11.0, "C", at(0)), ("A", "2", 13.0, "°C", at(0)),
            ("A", "1", 10.0, "°C", at(1)), ("A", "2", 10.0, "°C", at(1)), ("A", "1", 10.0, "°C", at(2)),
            ("A", "1", 10.0, "°C", at(3)), ("A", "2", -999.0, "°C", at(3)), ("A", "3", 9.0, "°C", at(1)),
            ("B", "1", 10.0, "°C", at(1)), ("A", "1", None, "°C", at(4)), ("A", "2", 1.0, "°C", at(4)),
        )
    )
    month = dt.date(2024, 3, 1)
    assert rows(found) == [("A", "1", "2", month, 2, 1.0), ("A", "1", "3", month, 1, -1.0), ("A", "2", "3", month, 1, -1.0)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_gaps_are_filled_on_a_straight_line_in_any_session_zone(spark, zone):
    # New York has no 02:00 on 10 March 2024; the stations' own clock has.
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = curation.fill_hourly_gaps(
            facts(
                spark,
                ("A", "1", 10.0, "°C", at(0, 5, 10)), ("A", "2", 12.0, "°C", at(0, 50, 10)), ("A", "1", 500.0, "°C", at(1, 0, 10)),
                ("A", "1", 17.0, "°C", at(3, 0, 10)), ("A", "1", 18.0, "°C", at(4, 0, 10)), ("B", "1", -999.0, "°C", at(4)), ("C", "1", 5.0, "°C", at(4)),
            )
        )
        got = [(r.estacion_id, r.hora, round(r.temperatura, 9), r.observada, r.horas_hueco) for r in found.orderBy("estacion_id", "hora").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        ("A", at(0, 0, 10), 11.0, True, 0), ("A", at(1, 0, 10), 13.0, False, 2), ("A", at(2, 0, 10), 15.0, False, 2),
        ("A", at(3, 0, 10), 17.0, True, 0), ("A", at(4, 0, 10), 18.0, True, 0), ("C", at(4), 5.0, True, 0),
    ]


def test_the_last_published_value_counts(spark):
    columns = "codigoestacion string, codigosensor string, fecha timestamp_ntz, valorobservado double, unidadmedida string, fechacargue timestamp"
    old, new = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    feed = [("01", "1", at(0), 9.0, "°C", old), ("01", "1", at(0), 8.0, "°C", old), ("01", "1", at(0), 3.0, "C", new), ("01", "1", at(0), 7.0, "°C", new),
            ("01", "1", at(0), 7.0, "C", new), ("01", "1", at(0), 7.0, "C", new), ("1", "1", at(0), 5.0, "°C", old)]
    found = [(r.codigoestacion, r.valorobservado, r.unidadmedida, r.valor_inicial, r.versiones) for r in curation.apply_source_corrections(spark.createDataFrame(feed, columns)).collect()]
    assert sorted(found) == [("01", 7.0, "C", 8.0, 4), ("1", 5.0, "°C", 5.0, 1)]


def test_every_quality_rule_sees_the_whole_table(spark):
    usual = [("A", "1", 20.0 + i % 3, "°C", at(i % 24, 0, 1 + i // 24)) for i in range(40)]
    obs = facts(spark, *usual, ("A", "1", 60.0, "°C", at(0)), ("A", "1", 161.0, "C", at(5, 30, 3)), ("A", "1", None, "°C", at(6, 30, 3)))
    stations = spark.createDataFrame([("A", "UNA", 1, 6.0, -75.0)], schemas.ESTACIONES)
    sensors = spark.createDataFrame([("1", "TEMPERATURA")], schemas.SENSORES)
    found = {r.id: (r.problemas, r.aprobada) for r in curation.quality_control_readings(obs, stations, sensors).collect()}
    assert len(found) == 43
    assert {i: p for i, (p, ok) in found.items() if not ok} == {1: ["conflicto"], 41: ["atipica", "conflicto"], 42: ["atipica", "rango", "unidad"]}
    assert found[43] == ([], True)


def test_station_documents_nest_place_sensors_and_newest_readings(spark):
    stations = spark.createDataFrame([("01", "UNA", 1, 6.0, -75.0), ("02", "OTRA", 9, None, None)], schemas.ESTACIONES)
    munis = spark.createDataFrame([(1, "M", 1, 7)], schemas.MUNICIPIOS)
    zones, deps = spark.createDataFrame([(1, "Z")], schemas.ZONAS), spark.createDataFrame([(1, "D")], schemas.DEPARTAMENTOS)
    sensors = spark.createDataFrame([("2", "TEMPERATURA")], schemas.SENSORES)
    obs = facts(spark, *[("01", str(1 + h % 2), float(h), "°C", at(h)) for h in range(6)], ("01", "2", 50.0, "°C", at(5)))
    one, other = documents.station_documents(stations, munis, zones, deps, sensors, obs).orderBy("codigo").collect()
    assert tuple(one.ubicacion) == ("M", None, "D", 6.0, -75.0)
    assert [tuple(s) for s in one.sensores] == [("1", None), ("2", "TEMPERATURA")]
    assert [r.valor for r in one.ultimas_lecturas] == [5.0, 50.0, 4.0, 3.0, 2.0]
    assert tuple(other.ubicacion) == (None,) * 5 and other.sensores == [] and other.ultimas_lecturas == []


def test_missing_fields_of_migrated_collections_are_reported(spark, tmp_path):
    tables = {
        "estaciones": spark.createDataFrame([("01", None, 1, 91.0, None)], schemas.ESTACIONES),
        "municipios": spark.createDataFrame([(1, "MU", 1, 5)], schemas.MUNICIPIOS),
        "zonas": spark.createDataFrame([(1, "ZONA")], schemas.ZONAS),
        "departamentos": spark.createDataFrame([(1, "DEP")], schemas.DEPARTAMENTOS),
        "sensores": spark.createDataFrame([("1", "TEMPERATURA")], schemas.SENSORES),
        "observaciones": facts(spark, ("01", "9", None, "C", None), ("01", "1", float("nan"), "°C", at(0))),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    found = document_jobs.validate_document_collections(spark, str(tmp_path))
    assert rows(found.select("coleccion", "campo", "regla")) == [
        ("estaciones", "latitud", "rango"), ("estaciones", "longitud", "requerido"), ("estaciones", "nombre", "requerido"),
        ("mediciones", "fecha", "requerido"), ("mediciones", "sensor_id", "requerido"), ("mediciones", "unidad_medida", "longitud"),
        ("mediciones", "valor", "rango"), ("mediciones", "valor", "requerido"),
        ("municipios", "nombre", "longitud"), ("municipios", "zona_id", "requerido"),
    ]
    with pytest.raises(ModelViolation, match="10 document fields"):
        document_jobs.validate_document_collections(spark, str(tmp_path), strict=True)
    assert document_jobs.migrate_to_documents(spark, str(tmp_path)).count() == 2


def test_stored_results_are_cut_from_the_same_verdicts(spark, small_dir):
    judged = curation_jobs.quality_control_readings(spark, small_dir)
    assert judged.count() == spark.read.parquet(f"{small_dir}/observaciones.parquet").count()
    assert judged.where("aprobada <> (size(problemas) = 0)").isEmpty()
    published = curation_jobs.publish_station_documents(spark, small_dir)
    assert published.count() == spark.read.parquet(f"{small_dir}/estaciones.parquet").count()


def test_readings_of_all_sources_stand_once(spark):
    parsed = spark.createDataFrame(
        [("A", "1", 0.0, "°C", at(1)), ("A", "1", 0.0, "°C", at(1)), ("A", "1", 0.0, "C", at(1))],
        "codigoestacion string, codigosensor string, valorobservado double, unidadmedida string, fecha timestamp_ntz",
    )
    utc = dt.timezone.utc
    judged = spark.createDataFrame(
        [("A", "1", 0.0, "°C", at(1).replace(tzinfo=utc), True), ("B", "1", 5.0, "°C", at(1).replace(tzinfo=utc), False)],
        "estacion_codigo string, sensor_codigo string, valor double, unidad_medida string, fecha timestamp, valido boolean",
    )
    found = curation.consolidate_readings(facts(spark, ("A", "1", -0.0, "°C", at(1)), ("a", "1", 0.0, "°C", at(1))), parsed, judged)
    assert rows(found) == [
        ("A", "1", 0.0, "C", at(1), ["feed"]),
        ("A", "1", 0.0, "°C", at(1), ["documentos", "feed", "observaciones"]),
        ("a", "1", 0.0, "°C", at(1), ["observaciones"]),
    ]
