"""Climate products: unusual spells and forecasts of each station, and monthly temperatures of each territory.

Readings are reduced to one row per station and day, or station and month, before anything else
happens, so what is shuffled afterwards grows with the network and not with its readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.functions.time import month_start
from isoterma.operators.quality import VALUE_MAX, VALUE_MIN

#: A day is hot above this quantile of its station's daily highs, and cold below the other one of the daily lows.
HOT_QUANTILE, COLD_QUANTILE = 0.9, 0.1
#: Consecutive days that make a spell.
LEAST_DAYS = 3


def heat_and_cold_spells(obs: DataFrame) -> DataFrame:
    """Runs of at least ``LEAST_DAYS`` days that are hot, or cold, for their station.

    Each station is measured by its own days. A day without plausible readings ends a run.
    """
    counted = obs.where(F.col("valor").between(VALUE_MIN, VALUE_MAX))
    days = counted.groupBy("estacion_id", F.col("fecha").cast("date").alias("dia")).agg(F.max("valor").alias("alta"), F.min("valor").alias("baja"))
    limits = days.groupBy("estacion_id").agg(
        F.percentile("alta", HOT_QUANTILE).alias("calor"), F.percentile("baja", COLD_QUANTILE).alias("frio")
    )
    hot = F.when(F.col("alta") > F.col("calor"), F.struct(F.lit("calor").alias("tipo"), F.col("alta").alias("valor")))
    cold = F.when(F.col("baja") < F.col("frio"), F.struct(F.lit("frio").alias("tipo"), F.col("baja").alias("valor")))
    unusual = days.join(limits, "estacion_id").select("estacion_id", "dia", F.inline(F.array_compact(F.array(hot, cold))))
    # Within a run, the date and the row number grow together.
    along = Window.partitionBy("estacion_id", "tipo").orderBy("dia")
    runs = unusual.withColumn("_run", F.date_sub("dia", F.row_number().over(along))).groupBy("estacion_id", "tipo", "_run")
    spells = runs.agg(
        F.min("dia").alias("inicio"),
        F.max("dia").alias("fin"),
        F.count(F.lit(1)).cast("int").alias("dias"),
        F.when(F.col("tipo") == "calor", F.max("valor")).otherwise(F.min("valor")).alias("extremo"),
    )
    return spells.where(F.col("dias") >= LEAST_DAYS).drop("_run")


def _territory(level: str, code: Column, name: Column) -> Column:
    return F.struct(F.lit(level).alias("nivel"), code.cast("int").alias("codigo"), name.cast("string").alias("nombre"))


def monthly_climate_bulletin(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly temperatures of every municipality, zone, department and the whole network.

    ``readings`` are trusted ones. All stations of a territory weigh the same, however often they report.
    ``locations`` places stations; readings of others don't count.
    """
    stations = readings.groupBy("estacion_id", month_start("fecha").alias("mes")).agg(
        F.avg("valor").alias("_media"), F.min("valor").alias("_minima"), F.max("valor").alias("_maxima"), F.count(F.lit(1)).alias("_lecturas")
    )
    levels = [_territory(level, F.col(f"{level}_id"), F.col(f"{level}_nombre")) for level in ("municipio", "zona", "departamento")]
    placed = stations.join(locations, "estacion_id").withColumn("_t", F.explode(F.array(*levels, _territory("red", F.lit(0), F.lit(None)))))
    return placed.groupBy("mes", "_t.nivel", "_t.codigo").agg(
        F.min("_t.nombre").alias("nombre"),
        F.avg("_media").alias("temperatura"),
        F.min("_minima").alias("minima"),
        F.max("_maxima").alias("maxima"),
        F.count(F.lit(1)).alias("estaciones"),
        F.sum("_lecturas").alias("lecturas"),
    )


def forecast_station_temperatures(obs: DataFrame, start: dt.datetime, hours: int = 168) -> DataFrame:
    """Hourly temperatures of every station from ``start`` on, known from its readings before.

    An hour's forecast is the station's mean at that hour of the day, in which a day counts
    less the longer it is past. Hours of the day that a station never reported get its mean over all hours.
    """
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    past = obs.where(F.col("valor").between(VALUE_MIN, VALUE_MAX) & (F.col("fecha") < begin))
    # This weight never reaches zero, so stations that went silent long ago have forecasts too.
    weight = 1 / F.pow(F.date_diff(begin.cast("date"), F.col("fecha").cast("date")) + 1.0, 2)
    daily = past.groupBy("estacion_id", F.hour("fecha").alias("_hour")).agg(F.sum(weight).alias("_w"), F.sum(weight * F.col("valor")).alias("_wt"))
    stations = daily.groupBy("estacion_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_hour", F.col("_wt") / F.col("_w")))).alias("_cycle"), (F.sum("_wt") / F.sum("_w")).alias("_mean")
    )
    ahead = stations.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    ahead = ahead.withColumn("hora", begin + F.make_dt_interval(F.lit(0), F.col("_i")))
    return ahead.select("estacion_id", "hora", F.coalesce(F.col("_cycle")[F.hour("hora")], "_mean").alias("temperatura"))


# Reference SQL (DuckDB) over the table views.

HEAT_AND_COLD_SPELLS_SQL = """
WITH d AS (
  SELECT estacion_id, CAST(fecha AS DATE) AS dia, max(valor) AS alta, min(valor) AS baja
  FROM observaciones WHERE valor BETWEEN -50 AND 100 GROUP BY ALL),
q AS (SELECT estacion_id, quantile_cont(alta, 0.9) AS calor, quantile_cont(baja, 0.1) AS frio FROM d GROUP BY ALL),
u AS (
  SELECT estacion_id, 'calor' AS tipo, dia, alta AS valor FROM d JOIN q USING (estacion_id) WHERE alta > calor
  UNION ALL
  SELECT estacion_id, 'frio', dia, baja FROM d JOIN q USING (estacion_id) WHERE baja < frio),
r AS (SELECT *, dia - CAST(row_number() OVER (PARTITION BY estacion_id, tipo ORDER BY dia) AS INTEGER) AS tramo FROM u)
SELECT estacion_id, tipo, min(dia) AS inicio, max(dia) AS fin, CAST(count(*) AS INTEGER) AS dias,
       CASE tipo WHEN 'calor' THEN max(valor) ELSE min(valor) END AS extremo
FROM r GROUP BY estacion_id, tipo, tramo HAVING count(*) >= 3
"""
