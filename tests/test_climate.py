"""Spells and monthly bulletins on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from isoterma.operators import climate
from isoterma.plans import climate_jobs
from tests.conftest import rows


def readings(spark, *found):
    return spark.createDataFrame(list(found), "estacion_id string, valor double, fecha timestamp_ntz")


def test_spells_need_three_days_in_a_row(spark):
    first = dt.datetime(2023, 12, 1, 12)
    # 60 days at 20 degrees, but for three hot days over the new year, two cold ones and a sensor fault.
    values = {k: 20.0 for k in range(60)} | {30: 31.0, 31: 33.0, 32: 32.0, 40: 5.0, 41: 4.0, 50: 999.0}
    found = climate.heat_and_cold_spells(readings(spark, *(("A", v, first + dt.timedelta(days=k)) for k, v in values.items())))
    assert rows(found) == [("A", "calor", dt.date(2023, 12, 31), dt.date(2024, 1, 2), 3, 33.0)]


def test_a_day_without_readings_ends_a_spell(spark):
    first = dt.datetime(2024, 1, 1)
    days = [(k, 20.0) for k in range(60)] + [(k, 30.0) for k in (60, 61, 63, 64)]
    assert rows(climate.heat_and_cold_spells(readings(spark, *(("A", v, first + dt.timedelta(days=k)) for k, v in days)))) == []


def test_stations_weigh_the_same_in_the_bulletin(spark):
    places = spark.createDataFrame(
        [("A", "a", 1, "Uno", 7, "Z", 5, "D"), ("B", "b", 1, "Uno", 7, "Z", 5, "D"), ("C", "c", 2, "Dos", 7, "Z", 5, "D")],
        "estacion_id string, estacion_nombre string, municipio_id int, municipio_nombre string, zona_id int, zona_nombre string, departamento_id int, departamento_nombre string",
    )
    at = dt.datetime(2024, 2, 29, 23, 59)
    found = climate.monthly_climate_bulletin(readings(spark, ("A", 10.0, at), ("A", 20.0, at), ("B", 21.0, at), ("C", 30.0, at), ("X", 99.0, at)), places)
    month = dt.date(2024, 2, 1)
    assert rows(found) == [
        (month, "departamento", 5, "D", 22.0, 10.0, 30.0, 3, 4),
        (month, "municipio", 1, "Uno", 18.0, 10.0, 21.0, 2, 3),
        (month, "municipio", 2, "Dos", 30.0, 30.0, 30.0, 1, 1),
        (month, "red", 0, None, 22.0, 10.0, 30.0, 3, 4),
        (month, "zona", 7, "Z", 22.0, 10.0, 30.0, 3, 4),
    ]


def test_all_levels_of_the_bulletin_count_the_same_readings(spark, small_dir):
    found = climate_jobs.monthly_climate_bulletin(spark, small_dir)
    totals = found.groupBy("mes").pivot("nivel").sum("lecturas").collect()
    assert totals and all(r.municipio == r.zona == r.departamento == r.red for r in totals)


def test_forecast_follows_the_daily_cycle_and_ignores_later_readings(spark):
    start = dt.datetime(2024, 3, 10)
    past = [("A", float(k % 24), start - dt.timedelta(days=20) + dt.timedelta(hours=k)) for k in range(480)]
    later = [("A", 90.0, start), ("C", 15.0, start)]
    found = climate.forecast_station_temperatures(readings(spark, *past, *later, ("B", 7.0, dt.datetime(1990, 1, 1, 5))), start).collect()
    by_station = {s: sorted((r.hora, r.temperatura) for r in found if r.estacion_id == s) for s in ("A", "B", "C")}
    hours = [start + dt.timedelta(hours=k) for k in range(168)]
    assert [h for h, _ in by_station["A"]] == hours and by_station["C"] == []
    assert all(abs(t - h.hour) < 1e-9 for h, t in by_station["A"])
    assert [h for h, _ in by_station["B"]] == hours and all(abs(t - 7.0) < 1e-9 for _, t in by_station["B"])


def test_forecast_beats_the_mean_of_each_station(spark, small_dir):
    start = dt.datetime(2024, 12, 1)
    obs = spark.read.parquet(f"{small_dir}/observaciones.parquet").where("valor between -50 and 100")
    means = obs.where(F.col("fecha") < F.lit(str(start)).cast("timestamp_ntz")).groupBy("estacion_id").agg(F.avg("valor").alias("media"))
    true = obs.groupBy("estacion_id", F.date_trunc("hour", "fecha").cast("timestamp_ntz").alias("hora")).agg(F.avg("valor").alias("real"))
    both = climate_jobs.forecast_station_temperatures(spark, small_dir).join(true, ["estacion_id", "hora"]).join(means, "estacion_id")
    error = both.agg(F.sum(F.abs(F.col("temperatura") - F.col("real"))).alias("ours"), F.sum(F.abs(F.col("media") - F.col("real"))).alias("mean")).first()
    assert error.ours <= 0.6 * error.mean
