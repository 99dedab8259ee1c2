"""Stations compared with the stations around them.

A sensor that drifts or sticks may stay within its own habits, but not within those of the
weather that it shares with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.functions.time import hour_floor
from isoterma.operators.quality import VALUE_MAX, VALUE_MIN

#: Stations that each one is compared with.
NEIGHBOURS = 5
#: An hour is reported if it departs from the station's usual difference by more standard deviations than this.
DEPARTURE = 3.0
#: Cell sizes of the search for neighbours; each halves the one before, down to about 50 metres.
LEVELS = 20


def hourly_temperatures(obs: DataFrame) -> DataFrame:
    """Mean plausible temperature per station and wall-clock hour, all sensors pooled."""
    counted = obs.where(F.col("valor").between(VALUE_MIN, VALUE_MAX) & F.col("estacion_id").isNotNull() & F.col("fecha").isNotNull())
    return counted.groupBy("estacion_id", hour_floor("fecha").alias("hora")).agg(F.avg("valor").alias("temperatura"))


def _haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Grows with the great-circle distance of two positions, and stays exact for near ones."""
    north = F.pow(F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2), 2)
    east = F.pow(F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2), 2)
    return north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east


def nearest_stations(stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest other stations of each, as pairs ``(estacion_id, vecina_id)``; of equally near ones, the smallest ids.

    Stations lie on a unit sphere that is cut into cubes of several sizes. The smallest cube
    with ``count`` others in it bounds how far a station's neighbours can be, so it is compared
    with the stations in the cubes of twice that size around it, and not with all. This holds
    across the date line and at the poles. Stations without an id or position have no neighbours.
    """
    known = stations.where("id is not null and latitud is not null and longitud is not null")
    placed = known.groupBy("id").agg(F.min(F.struct("latitud", "longitud")).alias("p")).select("id", "p.*")
    lat, lon = F.radians("latitud"), F.radians("longitud")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    levels = placed.withColumns(point).withColumn("nivel", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    # The largest cubes have sides of 4, so that a cube and those around it hold the whole sphere.
    cubes = levels.withColumns({axis: F.floor(F.col(axis) * F.pow(F.lit(2.0), F.col("nivel") - 2)) for axis in point})
    cube = ["nivel", "x", "y", "z"]
    full = cubes.groupBy(*cube).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > count).drop("n")
    smallest = cubes.join(full, cube, "left_semi").groupBy("id").agg(F.max("nivel").alias("_cube"))
    level = smallest.select("id", F.greatest(F.col("_cube") - 1, F.lit(0)).alias("nivel"))
    # Where too few stations share even the largest cube, all of them are compared.
    seeking = cubes.join(level, "id", "left").where(cubes["nivel"] == F.coalesce(level["nivel"], F.lit(0))).drop(level["nivel"])
    for axis in point:
        seeking = seeking.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    seeking = seeking.select(*cube, F.col("id").alias("estacion_id"), F.col("latitud").alias("_lat"), F.col("longitud").alias("_lon"))
    pairs = seeking.join(cubes, cube).where("estacion_id <> id")
    near = Window.partitionBy("estacion_id").orderBy(_haversine("_lat", "_lon", "latitud", "longitud"), "id")
    return pairs.withColumn("_rank", F.row_number().over(near)).where(F.col("_rank") <= count).select("estacion_id", F.col("id").alias("vecina_id"))


def compare_neighbouring_stations(hours: DataFrame, neighbours: DataFrame, departure: float = DEPARTURE) -> DataFrame:
    """Hours in which a station departs from its neighbours by far more or less than it usually does.

    ``hours`` are hourly temperatures. A station's anomaly is its temperature without its own
    daily cycle, so a valley can be compared with a ridge. ``diferencia`` is the anomaly minus the
    median anomaly of the ``vecinas`` neighbours that have a temperature in the same hour.
    """
    cycle = Window.partitionBy("estacion_id", F.hour("hora"))
    anomalies = hours.withColumn("_anomalia", F.col("temperatura") - F.avg("temperatura").over(cycle))
    # Each station's hours go to itself and to the stations that it is a neighbour of.
    own = neighbours.select("estacion_id", F.col("estacion_id").alias("vecina_id")).distinct()
    readers = neighbours.unionByName(own).select(F.col("estacion_id").alias("_lectora"), F.col("vecina_id").alias("estacion_id"))
    sent = anomalies.join(readers, "estacion_id")
    is_own = F.col("_lectora") == F.col("estacion_id")
    met = sent.groupBy(F.col("_lectora").alias("estacion_id"), "hora").agg(
        F.max(F.when(is_own, F.col("temperatura"))).alias("temperatura"),
        F.max(F.when(is_own, F.col("_anomalia"))).alias("_anomalia"),
        F.median(F.when(~is_own, F.col("_anomalia"))).alias("_alrededor"),
        F.count(F.when(~is_own, True)).cast("int").alias("vecinas"),
    )
    compared = met.where("temperatura is not null and vecinas > 0").withColumn("diferencia", F.col("_anomalia") - F.col("_alrededor"))
    station = Window.partitionBy("estacion_id")
    usual, spread = F.avg("diferencia").over(station), F.stddev_samp("diferencia").over(station)
    judged = compared.withColumn("z_score", F.abs(F.col("diferencia") - usual) / F.nullif(spread, F.lit(0.0)))
    return judged.where(F.col("z_score") > departure).select("estacion_id", "hora", "temperatura", "diferencia", "vecinas", "z_score")


# Reference SQL (DuckDB) over the table views. It compares all stations with each other.

COMPARE_NEIGHBOURING_STATIONS_SQL = """
WITH h AS (
  SELECT estacion_id, date_trunc('hour', fecha) AS hora, avg(valor) AS temperatura
  FROM observaciones WHERE valor BETWEEN -50 AND 100 GROUP BY ALL),
a AS (SELECT *, temperatura - avg(temperatura) OVER (PARTITION BY estacion_id, hour(hora)) AS anomalia FROM h),
e AS (SELECT id, radians(latitud) AS lat, radians(longitud) AS lon FROM estaciones WHERE id IN (SELECT estacion_id FROM h)),
v AS (
  SELECT s.id AS estacion_id, o.id AS vecina_id FROM e s JOIN e o ON s.id <> o.id
  QUALIFY row_number() OVER (
    PARTITION BY s.id
    ORDER BY pow(sin((o.lat - s.lat) / 2), 2) + cos(s.lat) * cos(o.lat) * pow(sin((o.lon - s.lon) / 2), 2), o.id) <= 5),
d AS (
  SELECT a.estacion_id, a.hora, a.temperatura, a.anomalia - median(b.anomalia) AS diferencia, CAST(count(*) AS INTEGER) AS vecinas
  FROM a JOIN v USING (estacion_id) JOIN a b ON b.estacion_id = v.vecina_id AND b.hora = a.hora
  GROUP BY a.estacion_id, a.hora, a.temperatura, a.anomalia)
SELECT estacion_id, hora, temperatura, diferencia, vecinas,
       abs(diferencia - avg(diferencia) OVER s) / stddev_samp(diferencia) OVER s AS z_score
FROM d WINDOW s AS (PARTITION BY estacion_id) QUALIFY z_score > 3
"""
