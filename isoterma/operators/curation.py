"""Readings made fit for use: corrected, judged, compared between sensors and without holes.

Every function reduces readings to one row per station, sensor and time, or per
station and hour, before it looks along time, so a busy station's windows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.functions.time import hour_floor, instant_to_utc_wall_clock, month_start
from isoterma.operators.cleaning import PARSE_RAW_FEED_SQL
from isoterma.operators.documents import READ_JSON_DOCUMENTS_SQL, VALIDATE_READING_DOCUMENTS_SQL
from isoterma.operators.outliers import detect_outliers
from isoterma.operators.quality import VALUE_MAX, VALUE_MIN


def _plausible() -> Column:
    return F.col("valor").between(VALUE_MIN, VALUE_MAX)


def station_sensor_drift(readings: DataFrame) -> DataFrame:
    """Mean difference between two sensors of a station at the same instants, per month.

    A sensor's value at an instant is the mean of its distinct plausible values there.
    Each pair of sensors appears once, the smaller code first.
    """
    known = _plausible() & F.col("estacion_id").isNotNull() & F.col("sensor_id").isNotNull() & F.col("fecha").isNotNull()
    means = readings.where(known).groupBy("estacion_id", "fecha", "sensor_id").agg(F.expr("avg(DISTINCT valor)").alias("valor"))
    # An instant holds one entry per sensor of the station, however many rows it has.
    instants = means.groupBy("estacion_id", "fecha").agg(F.collect_list(F.struct("sensor_id", "valor")).alias("sensores"))
    first = instants.where(F.size("sensores") > 1).select("estacion_id", "fecha", "sensores", F.explode("sensores").alias("a"))
    pairs = first.select("estacion_id", "fecha", "a", F.explode("sensores").alias("b")).where("a.sensor_id < b.sensor_id")
    return pairs.groupBy(
        "estacion_id", F.col("a.sensor_id").alias("sensor_a"), F.col("b.sensor_id").alias("sensor_b"), month_start("fecha").alias("mes")
    ).agg(F.count(F.lit(1)).alias("instantes"), F.avg(F.col("b.valor") - F.col("a.valor")).alias("diferencia_media"))


def fill_hourly_gaps(obs: DataFrame) -> DataFrame:
    """Hourly temperatures of each station from its first observed hour to its last.

    Hours without plausible readings lie on the straight line between the observed hours
    around them. ``horas_hueco`` is the length of the gap that an hour belongs to.
    """
    hours = obs.where(_plausible() & F.col("fecha").isNotNull() & F.col("estacion_id").isNotNull())
    hours = hours.groupBy("estacion_id", hour_floor("fecha").alias("_h")).agg(F.avg("valor").alias("_t"))
    along = Window.partitionBy("estacion_id").orderBy("_h")
    # The difference of two wall-clock times does not pass through the session's time zone.
    wait = F.lead("_h").over(along) - F.col("_h")
    ahead = hours.withColumns({"_wait": wait, "_next": F.lead("_t").over(along)})
    steps = (F.date_part(F.lit("DAY"), "_wait") * 24 + F.date_part(F.lit("HOUR"), "_wait")).cast("int")
    ahead = ahead.withColumn("_n", F.coalesce(steps, F.lit(1)))
    filled = ahead.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    observed = F.col("_i") == 0
    return filled.select(
        "estacion_id",
        (F.col("_h") + F.make_dt_interval(F.lit(0), F.col("_i"))).alias("hora"),
        F.when(observed, F.col("_t")).otherwise(F.col("_t") + (F.col("_next") - F.col("_t")) * F.col("_i") / F.col("_n")).alias("temperatura"),
        observed.alias("observada"),
        F.when(observed, 0).otherwise(F.col("_n") - 1).alias("horas_hueco"),
    )


def apply_source_corrections(parsed: DataFrame) -> DataFrame:
    """The last published value of each station, sensor and time of a parsed feed.

    Of values published together the largest counts, then the smallest unit. Rows
    without a publication time count as published first.
    """
    published = F.coalesce(F.unix_micros("fechacargue"), F.lit(-(1 << 62)))
    last = F.struct((-published).alias("p"), (-F.col("valorobservado")).alias("v"), "unidadmedida", "valorobservado", "fechacargue")
    first = F.struct(published.alias("p"), "valorobservado")
    kept = parsed.groupBy("codigoestacion", "codigosensor", "fecha").agg(
        F.min(last).alias("_last"), F.min(first).alias("_first"), F.count_distinct("valorobservado").alias("versiones")
    )
    return kept.select(
        "codigoestacion",
        "codigosensor",
        "fecha",
        "_last.valorobservado",
        "_last.unidadmedida",
        "_last.fechacargue",
        F.col("_first.valorobservado").alias("valor_inicial"),
        "versiones",
    )


def quality_control_readings(obs: DataFrame, stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading with the quality rules it breaks, each rule judged on the whole table."""
    unusual = detect_outliers(obs, stations, sensors).select(F.col("observacion_id").alias("id")).distinct().withColumn("_atipica", F.lit(True))
    place = ["estacion_id", "sensor_id", "fecha"]
    several = obs.groupBy(*place).agg(F.min("valor").alias("_least"), F.max("valor").alias("_most"))
    several = several.where("_least < _most").select(*place, F.lit(True).alias("_conflicto"))
    judged = obs.join(unusual, "id", "left").join(several, place, "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_atipica"), "atipica"),
            F.when(F.col("_conflicto"), "conflicto"),
            F.when(~_plausible(), "rango"),
            F.when(F.char_length("unidad_medida") < 2, "unidad"),
        )
    )
    return judged.select(*obs.columns, problems.alias("problemas")).withColumn("aprobada", F.size("problemas") == 0)


def consolidate_readings(obs: DataFrame, parsed: DataFrame, judged: DataFrame) -> DataFrame:
    """Every distinct reading of the facts, a parsed feed and judged documents once, with the sources that hold it.

    Readings that differ in station, sensor, value, unit or time are different ones.
    Only valid documents count; their times are read in UTC.
    """
    reading = ["estacion_id", "sensor_id", "valor", "unidad_medida", "fecha"]
    documents = judged.where("valido").select("estacion_codigo", "sensor_codigo", "valor", "unidad_medida", instant_to_utc_wall_clock("fecha"))
    feed = parsed.select("codigoestacion", "codigosensor", "valorobservado", "unidadmedida", "fecha")
    # In alphabetical order, as the sources are listed.
    sources = {"documentos": documents, "feed": feed, "observaciones": obs.select(*reading)}
    first, *others = [rows.toDF(*reading).withColumn("_fuente", F.lit(name)) for name, rows in sources.items()]
    for rows in others:
        first = first.union(rows)
    held = first.groupBy(*reading).agg(*[F.max(F.col("_fuente") == name).alias(f"_{name}") for name in sources])
    return held.select(*reading, F.array_compact(F.array(*[F.when(F.col(f"_{name}"), name) for name in sources])).alias("fuentes"))


# Reference SQL (DuckDB) over the table views.

STATION_SENSOR_DRIFT_SQL = """
WITH m AS (
  SELECT estacion_id, sensor_id, fecha, avg(DISTINCT valor) AS v FROM lecturas_paralelas
  WHERE valor BETWEEN -50 AND 100 GROUP BY ALL)
SELECT a.estacion_id, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, CAST(date_trunc('month', a.fecha) AS DATE) AS mes,
       count(*) AS instantes, avg(b.v - a.v) AS diferencia_media
FROM m a JOIN m b ON a.estacion_id = b.estacion_id AND a.fecha = b.fecha AND a.sensor_id < b.sensor_id
GROUP BY ALL
"""

APPLY_SOURCE_CORRECTIONS_SQL = f"""
SELECT codigoestacion, codigosensor, fecha,
       first(valorobservado ORDER BY fechacargue DESC, valorobservado DESC, unidadmedida) AS valorobservado,
       first(unidadmedida ORDER BY fechacargue DESC, valorobservado DESC, unidadmedida) AS unidadmedida,
       max(fechacargue) AS fechacargue,
       first(valorobservado ORDER BY fechacargue, valorobservado) AS valor_inicial,
       count(DISTINCT valorobservado) AS versiones
FROM ({PARSE_RAW_FEED_SQL}) GROUP BY codigoestacion, codigosensor, fecha
"""

CONSOLIDATE_READINGS_SQL = f"""
SELECT estacion_id, sensor_id, valor, unidad_medida, fecha, list_sort(list(DISTINCT fuente)) AS fuentes
FROM (
  SELECT estacion_id, sensor_id, valor, unidad_medida, fecha, 'observaciones' AS fuente FROM observaciones
  UNION ALL
  SELECT codigoestacion, codigosensor, valorobservado, unidadmedida, fecha, 'feed' FROM ({PARSE_RAW_FEED_SQL})
  UNION ALL
  SELECT estacion_codigo, sensor_codigo, valor, unidad_medida, timezone('UTC', fecha), 'documentos'
  FROM ({READ_JSON_DOCUMENTS_SQL}) JOIN ({VALIDATE_READING_DOCUMENTS_SQL}) USING (doc_id) WHERE valido)
GROUP BY ALL
"""
