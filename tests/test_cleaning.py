"""Raw feed to the normalised model, on small made-up feeds with odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.operators import cleaning, conflicts
from isoterma.plans.load_jobs import normalize_tables
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def feed_row(code="0011000017", sensor="0045", when="03/01/2024 07:00:00 AM", value=20.5, name="LA PLAYA",
             dep="ANTIOQUIA", mun="MEDELLÍN", zone="CAUCA", lat=6.2, lon=-75.5, desc="TEMPERATURA DEL AIRE",
             unit="°C", published=T0):
    return (code, sensor, when, value, name, dep, mun, zone, lat, lon, desc, unit, published)


def make_feed(spark, rows_):
    # Made-up feed rows for the test.
    return spark.createDataFrame(rows_, schemas.RAW_FEED)


def test_parse_and_quarantine_split_the_feed(spark):
    feed = make_feed(spark, [
        feed_row(),
        feed_row(),
        feed_row(value=None),
        feed_row(unit=None, when=""),
        feed_row(when="2024-03-01 07:00"),
        feed_row(when=None, sensor=None),
    ])
    parsed = cleaning.parse_raw_feed(feed)
    assert parsed.count() == 2
    assert parsed.first()["fecha"] == dt.datetime(2024, 3, 1, 7, 0)
    reasons = sorted(tuple(r["motivos"]) for r in cleaning.quarantine_feed_rows(feed).collect())
    assert reasons == sorted([
        ("valor_nulo",), ("unidad_nula", "fecha_invalida"), ("fecha_invalida",), ("sensor_nulo", "fecha_nula"),
    ])


def test_deduplicate_keeps_first_publication_and_case_differences(spark):
    later = T0 + dt.timedelta(days=3)
    feed = make_feed(spark, [feed_row(published=later), feed_row(), feed_row(name="La Playa"), feed_row(dep=None), feed_row(dep=None)])
    out = cleaning.deduplicate_raw_feed(feed)
    assert out.count() == 3
    first = out.where((F.col("nombreestacion") == "LA PLAYA") & F.col("departamento").isNotNull()).first()
    assert first["fechacargue"].replace(tzinfo=dt.timezone.utc) == T0


def test_repair_rules_apply_in_order_on_upper_cased_names(spark):
    feed = make_feed(spark, [feed_row(name="Aeropuerto Los Almendros - AUT"), feed_row(name="LOS_ALMENDROS"), feed_row(name=None)])
    rules = (
        cleaning.StationRepair("%LOS ALMENDROS%", "AEROPUERTO LOS ALMENDROS", 6.3, -75.4),
        cleaning.StationRepair("AEROPUERTO%", "AEROPUERTO", 1.0, 2.0),
    )
    out = [(r["nombreestacion"], r["latitud"]) for r in cleaning.repair_station_names(feed, rules).collect()]
    assert out == [("AEROPUERTO", 1.0), ("LOS_ALMENDROS", 6.2), (None, 6.2)]


def test_station_takes_the_most_frequent_spelling_and_reports_conflicts(spark):
    feed = make_feed(spark, [
        feed_row(name="LA PLAYA"), feed_row(name="LA PLAYA", when="03/01/2024 08:00:00 AM"),
        feed_row(name="LA PLAYA ", lat=6.21),
        feed_row(code="0022000001", name="B", lat=7.0), feed_row(code="0022000001", name="A", lat=7.0),
        feed_row(code="0033000001", name=None),
    ])
    d = cleaning.feed_descriptors(feed)
    deps, zones = cleaning.extract_departments(d), cleaning.extract_zones(d)
    munis = cleaning.extract_municipalities(d, deps, zones)
    ex = cleaning.extract_stations(d, cleaning.resolve_place_ids(d, deps, zones, munis))
    got = {r["id"]: (r["nombre"], r["latitud"], r["municipio_id"]) for r in ex.stations.collect()}
    assert got == {"0011000017": ("LA PLAYA", 6.2, 1), "0022000001": ("A", 7.0, 1), "0033000001": (None, None, None)}
    assert sorted(r["codigoestacion"] for r in ex.conflicts.collect()) == ["0011000017", "0011000017", "0022000001", "0022000001"]
    raw_conflicts = conflicts.station_spelling_conflicts(feed)
    assert {r["codigoestacion"] for r in raw_conflicts.collect()} == {"0011000017", "0022000001"}


def test_dimensions_number_names_and_match_them_ignoring_case(spark):
    feed = make_feed(spark, [
        feed_row(dep="ANTIOQUIA", zone="CAUCA", mun="B"),
        feed_row(dep="antioquia", zone="NECHÍ", mun="A"),
        feed_row(dep="CALDAS", zone="CAUCA", mun="A"),
        feed_row(dep=None, zone="CAUCA", mun="C"),
    ])
    d = cleaning.feed_descriptors(feed)
    deps, zones = cleaning.extract_departments(d), cleaning.extract_zones(d)
    assert rows(deps) == [(1, "ANTIOQUIA"), (2, "CALDAS"), (3, "antioquia")]
    assert rows(zones) == [(1, "CAUCA"), (2, "NECHÍ")]
    # 'antioquia' equals ANTIOQUIA ignoring case, but has an id of its own.
    munis = cleaning.extract_municipalities(d, deps, zones)
    assert rows(munis) == [(1, "A", 2, 1), (2, "B", 1, 1), (3, "C", None, 1), (4, "A", 3, 2)]
    given = spark.createDataFrame([(8, "Antioquia"), (7, "ANTIOQUia"), (9, "caldas")], "id int, nombre string")
    found = cleaning.place_keys(d, given, zones)
    assert rows(found.select("departamento", "departamento_id")) == [("ANTIOQUIA", 7), ("CALDAS", 9), ("antioquia", 7), (None, None)]


def test_load_facts_keeps_conflicting_values_and_numbers_densely(spark):
    feed = make_feed(spark, [
        feed_row(when="03/01/2024 08:00:00 AM"), feed_row(when="03/01/2024 08:00:00 AM"),
        feed_row(when="03/01/2024 07:00:00 AM", value=21.0), feed_row(when="03/01/2024 07:00:00 AM", value=20.0),
        feed_row(code="0022000001", when="03/01/2024 07:00:00 AM"),
    ])
    facts = cleaning.load_facts(cleaning.parse_raw_feed(feed))
    got = [(r["id"], r["estacion_id"], r["valor"], r["fecha"].hour) for r in facts.orderBy("id").collect()]
    assert got == [(1, "0011000017", 20.0, 7), (2, "0011000017", 21.0, 7), (3, "0022000001", 20.5, 7), (4, "0011000017", 20.5, 8)]


def test_normalising_a_repeated_feed_gives_the_same_model(spark, small_dir):
    feed = spark.read.schema(schemas.RAW_FEED).parquet(f"{small_dir}/datos_provisionales.parquet")
    once = normalize_tables(feed)
    twice = normalize_tables(feed.unionByName(feed).repartition(5))
    for name in ["departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones"]:
        assert rows(once[name]) == rows(twice[name]), name
