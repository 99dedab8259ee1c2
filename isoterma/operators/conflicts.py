"""Descriptions and readings that would break a key of the station model.

Each check aggregates the feed's descriptive columns first, so the large
feed is reduced map-side to one row per distinct description before the
shuffle; the conflict windows then run over that small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def station_spelling_conflicts(raw: DataFrame) -> DataFrame:
    """Station codes with two or more (name, latitude, longitude) combinations.

    Null parts count as values; ``filas`` counts feed rows of a combination,
    ``variantes`` the combinations of its code.
    """
    combos = raw.where(F.col("codigoestacion").isNotNull()).groupBy(
        "codigoestacion", "nombreestacion", "latitud", "longitud"
    ).agg(F.count(F.lit(1)).alias("filas"))
    counted = combos.withColumn("variantes", F.count(F.lit(1)).over(Window.partitionBy("codigoestacion")))
    return counted.where(F.col("variantes") > 1).select(
        "codigoestacion", "nombreestacion", "latitud", "longitud", "filas", F.col("variantes").cast("bigint")
    )


def municipality_zone_conflicts(raw: DataFrame) -> DataFrame:
    """Municipalities (within a department, case folded) placed in more than one zone."""
    folded = raw.where(
        F.col("municipio").isNotNull() & F.col("departamento").isNotNull() & F.col("zonahidrografica").isNotNull()
    ).select(
        F.lower("municipio").alias("municipio"),
        F.lower("departamento").alias("departamento"),
        F.lower("zonahidrografica").alias("zona"),
    )
    per_zone = folded.groupBy("municipio", "departamento", "zona").agg(F.count(F.lit(1)).alias("filas"))
    per_place = per_zone.groupBy("municipio", "departamento").agg(
        F.sort_array(F.collect_list("zona")).alias("zonas"), F.sum("filas").alias("filas")
    )
    return per_place.where(F.size("zonas") > 1).select("municipio", "departamento", "zonas", "filas")


def conflicting_readings(obs: DataFrame) -> DataFrame:
    """(station, sensor, time) with two or more distinct values, values ascending."""
    grouped = obs.groupBy("estacion_id", "sensor_id", "fecha").agg(
        F.sort_array(F.collect_set("valor")).alias("valores"), F.count(F.lit(1)).alias("lecturas")
    )
    return grouped.where(F.size("valores") > 1)


# Reference SQL (DuckDB) over the raw feed and fact table views.
STATION_SPELLING_CONFLICTS_SQL = """
SELECT codigoestacion, nombreestacion, latitud, longitud, filas, variantes FROM (
  SELECT *, count(*) OVER (PARTITION BY codigoestacion) AS variantes FROM (
    SELECT codigoestacion, nombreestacion, latitud, longitud, count(*) AS filas
    FROM datos_provisionales WHERE codigoestacion IS NOT NULL GROUP BY ALL))
WHERE variantes > 1
"""

MUNICIPALITY_ZONE_CONFLICTS_SQL = """
SELECT municipio, departamento, list_sort(list(DISTINCT zona)) AS zonas, count(*) AS filas
FROM (SELECT lower(municipio) AS municipio, lower(departamento) AS departamento, lower(zonahidrografica) AS zona
      FROM datos_provisionales
      WHERE municipio IS NOT NULL AND departamento IS NOT NULL AND zonahidrografica IS NOT NULL)
GROUP BY municipio, departamento
HAVING count(DISTINCT zona) > 1
"""

CONFLICTING_READINGS_SQL = """
SELECT estacion_id, sensor_id, fecha, list_sort(list(DISTINCT valor)) AS valores, count(*) AS lecturas
FROM observaciones GROUP BY estacion_id, sensor_id, fecha
HAVING count(DISTINCT valor) > 1
"""
