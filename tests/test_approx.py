"""Approximate jobs against their exact counterparts, within the stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from isoterma.plans import analysis_jobs


def test_hourly_coverage_approx_counts_readings_exactly_and_stations_closely(spark, small_dir):
    exact = {r.hora: r for r in analysis_jobs.hourly_coverage(spark, small_dir).collect()}
    approx = analysis_jobs.hourly_coverage_approx(spark, small_dir).collect()
    assert len(approx) == 24
    for r in approx:
        e = exact[r.hora]
        assert r.numero_observaciones == e.numero_observaciones
        assert abs(r.numero_estaciones - e.numero_estaciones) <= max(1, 0.05 * e.numero_estaciones)


def test_sketch_quartiles_stay_within_their_rank_error(spark, small_dir):
    obs = spark.read.parquet(f"{small_dir}/observaciones.parquet").where(F.year("fecha") == 2024)
    approx = analysis_jobs.station_month_quartiles_approx(spark, small_dir)
    ranked = obs.withColumn("mes", F.month("fecha").cast("int")).join(approx, ["estacion_id", "mes"])
    # Share of each station-month's readings at or below the sketch quartiles.
    shares = ranked.groupBy("estacion_id", "mes", "lecturas").agg(
        (F.count_if(F.col("valor") <= F.col("q1")) / F.count(F.lit(1))).alias("below_q1"),
        (F.count_if(F.col("valor") < F.col("q1")) / F.count(F.lit(1))).alias("strictly_below_q1"),
        (F.count_if(F.col("valor") <= F.col("q3")) / F.count(F.lit(1))).alias("below_q3"),
        (F.count_if(F.col("valor") < F.col("q3")) / F.count(F.lit(1))).alias("strictly_below_q3"),
    ).collect()
    assert shares
    tolerance = 1 / 1000
    for s in shares:
        slack = tolerance + 1 / s.lecturas
        assert s.strictly_below_q1 - slack <= 0.25 <= s.below_q1 + slack
        assert s.strictly_below_q3 - slack <= 0.75 <= s.below_q3 + slack
