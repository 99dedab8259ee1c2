"""Round trips of the text sources and sinks, each in a fresh folder."""

from __future__ import annotations

import json

from isoterma import schemas
from isoterma.sources import export_csv, read_dimension_csv, read_json_array, read_raw_feed, register_view
from tests.conftest import rows


def test_feed_csv_round_trip_keeps_codes_and_accents(spark, small_dir, tmp_path):
    feed = spark.read.schema(schemas.RAW_FEED).parquet(f"{small_dir}/datos_provisionales.parquet").drop("fechacargue")
    # The feed holds both NULL and empty times, so NULL gets its own marker.
    export_csv(feed, str(tmp_path / "feed"), sep=",", null_value="\\N")
    back = read_raw_feed(spark, str(tmp_path / "feed"), fmt="csv", sep=",", null_value="\\N")
    assert rows(back) == rows(feed)


def test_dimension_csv_round_trip(spark, small_dir, tmp_path):
    stations = spark.read.parquet(f"{small_dir}/estaciones.parquet")
    export_csv(stations, str(tmp_path / "estaciones"))
    back = read_dimension_csv(spark, str(tmp_path / "estaciones"), schemas.ESTACIONES)
    assert rows(back) == rows(stations)


def test_pretty_printed_json_array_is_read_whole(spark, tmp_path):
    # Made-up municipality documents written as one indented JSON array.
    docs = [{"id": 1, "nombre": "MEDELLÍN", "departamento_id": 1, "zona_id": 2}, {"id": 2, "nombre": "BELLO", "departamento_id": 1, "zona_id": 2}]
    (tmp_path / "municipios.json").write_text(json.dumps(docs, indent=2, ensure_ascii=False), encoding="utf-8")
    back = read_json_array(spark, str(tmp_path / "municipios.json"), schemas.MUNICIPIOS)
    assert rows(back) == [(1, "MEDELLÍN", 1, 2), (2, "BELLO", 1, 2)]


def test_registered_view_answers_sql(spark, small_dir):
    register_view(spark.read.parquet(f"{small_dir}/zonas.parquet"), "zonas_vista")
    assert spark.sql("SELECT count(*) FROM zonas_vista").first()[0] == spark.read.parquet(f"{small_dir}/zonas.parquet").count()
