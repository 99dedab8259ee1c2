"""Raw feed to the normalised station model.

The raw feed (``datos_provisionales``) repeats rows, re-sends corrected
values, carries several spellings of some station names and a few rows that
cannot be loaded.  The operators here type it, set rejects aside, repair known
spellings and derive the five dimensions and the fact table.  Every dimension
comes from one small aggregate of the feed's descriptive columns, so the
large feed is shuffled once for the dimensions and once for the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.functions.time import parse_feed_time
from isoterma.operators.keys import assign_dense_ids, number_rows
from isoterma.schemas import RAW_FEED_SOURCE_COLUMNS


@dataclass(frozen=True)
class StationRepair:
    """Overwrite name and position of feed rows whose upper-cased name matches ``pattern``.

    In ``pattern`` ``%`` stands for any text, possibly empty; every other
    character matches itself.
    """

    pattern: str
    name: str
    latitude: float
    longitude: float


# The one spelling fix the source model applies: the airport station's variants.
DEFAULT_STATION_REPAIRS = (
    StationRepair("%LOS ALMENDROS%", "AEROPUERTO LOS ALMENDROS", 6.3181944, -75.4602778),
)

FACT_KEY = ["estacion_id", "sensor_id", "valor", "unidad_medida", "fecha"]
FACT_ORDER = ["fecha", "estacion_id", "sensor_id", "valor", "unidad_medida"]
FACT_COLUMNS = ["id", "estacion_id", "sensor_id", "valor", "unidad_medida", "fecha"]

PARSED_COLUMNS = [
    "codigoestacion",
    "codigosensor",
    "fecha",
    "valorobservado",
    "unidadmedida",
    "nombreestacion",
    "departamento",
    "municipio",
    "zonahidrografica",
    "latitud",
    "longitud",
    "descripcionsensor",
    "fechacargue",
]

# Reject reasons, in the order they are listed.
REJECT_REASONS = ("estacion_nula", "sensor_nulo", "valor_nulo", "unidad_nula", "fecha_nula", "fecha_invalida")


def required_fields_present() -> Column:
    """Station, sensor, value and unit are all present."""
    return (
        F.col("codigoestacion").isNotNull()
        & F.col("codigosensor").isNotNull()
        & F.col("valorobservado").isNotNull()
        & F.col("unidadmedida").isNotNull()
    )


def parse_raw_feed(raw: DataFrame) -> DataFrame:
    """Typed feed rows: every row with all reading fields and a valid time.

    ``fecha`` is the month-first 12-hour ``fechaobservacion`` as wall-clock
    ``TIMESTAMP_NTZ``; other columns are copied unchanged.  Repeats are kept.
    """
    typed = raw.withColumn("fecha", parse_feed_time(F.col("fechaobservacion")))
    return typed.where(required_fields_present() & F.col("fecha").isNotNull()).select(*PARSED_COLUMNS)


def reject_reasons(raw: DataFrame) -> Column:
    """Array of every reason a feed row cannot be loaded, empty for a good row."""
    text = F.col("fechaobservacion")
    return F.array_compact(
        F.array(
            F.when(F.col("codigoestacion").isNull(), F.lit(REJECT_REASONS[0])),
            F.when(F.col("codigosensor").isNull(), F.lit(REJECT_REASONS[1])),
            F.when(F.col("valorobservado").isNull(), F.lit(REJECT_REASONS[2])),
            F.when(F.col("unidadmedida").isNull(), F.lit(REJECT_REASONS[3])),
            F.when(text.isNull(), F.lit(REJECT_REASONS[4])),
            F.when(text.isNotNull() & parse_feed_time(text).isNull(), F.lit(REJECT_REASONS[5])),
        )
    )


def quarantine_feed_rows(raw: DataFrame) -> DataFrame:
    """Feed rows a load must reject, each with its reasons (repeats kept)."""
    flagged = raw.withColumn("motivos", reject_reasons(raw))
    return flagged.where(F.size("motivos") > 0).select(
        "codigoestacion",
        "codigosensor",
        "fechaobservacion",
        "valorobservado",
        "unidadmedida",
        "fechacargue",
        "motivos",
    )


#: Spark passes rows straight on to at most this many partitions (its default for
#: ``spark.shuffle.sort.bypassMergeThreshold``); for more, a task first gathers its rows in memory.
REPEAT_PARTITIONS = 200


def repeats_together(raw: DataFrame) -> DataFrame:
    """The feed with all repeats of a row in one partition.

    Few rows of a file repeat each other, so grouping them before the shuffle
    would hold nearly all rows of a file split in memory and remove little.
    """
    return raw.repartition(REPEAT_PARTITIONS, "codigoestacion", "codigosensor", "fechaobservacion")


def deduplicate_raw_feed(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the twelve source columns.

    Nulls group together; ``fechacargue`` becomes the first publication time.
    """
    return repeats_together(raw).groupBy(*RAW_FEED_SOURCE_COLUMNS).agg(F.min("fechacargue").alias("fechacargue"))


def _like_literal(pattern: str) -> str:
    """Turn a pattern where only ``%`` is special into a Spark LIKE pattern."""
    return pattern.replace("\\", "\\\\").replace("_", "\\_")


def apply_station_repairs(raw: DataFrame, rules=DEFAULT_STATION_REPAIRS) -> DataFrame:
    """Apply repair rules in order, each to the result of the previous one.

    A rule matches on the upper-cased ``nombreestacion`` (accents kept) and
    then sets name, latitude and longitude together.  A null name matches
    nothing.  All columns are kept.
    """
    out = raw
    for rule in rules:
        hit = F.coalesce(F.upper(F.col("nombreestacion")).like(_like_literal(rule.pattern)), F.lit(False))
        out = out.withColumns(
            {
                "nombreestacion": F.when(hit, F.lit(rule.name)).otherwise(F.col("nombreestacion")),
                "latitud": F.when(hit, F.lit(float(rule.latitude))).otherwise(F.col("latitud")),
                "longitud": F.when(hit, F.lit(float(rule.longitude))).otherwise(F.col("longitud")),
            }
        )
    return out


def repair_station_names(raw: DataFrame, rules=DEFAULT_STATION_REPAIRS) -> DataFrame:
    """Feed rows after the repair rules, with the columns needed to check each repair."""
    return apply_station_repairs(raw, rules).select(
        "codigoestacion",
        "nombreestacion",
        "latitud",
        "longitud",
        "codigosensor",
        "fechaobservacion",
        "valorobservado",
        "fechacargue",
    )


DESCRIPTOR_COLUMNS = [
    "codigoestacion",
    "nombreestacion",
    "latitud",
    "longitud",
    "municipio",
    "departamento",
    "zonahidrografica",
    "codigosensor",
    "descripcionsensor",
]


def feed_descriptors(raw: DataFrame) -> DataFrame:
    """Distinct descriptive columns of the feed with their row counts.

    Every dimension is derived from this aggregate.  It has one row per
    station spelling, place and sensor, so it is small whatever the size of
    the feed, and partial aggregation shrinks the feed before its shuffle.
    """
    return raw.groupBy(*DESCRIPTOR_COLUMNS).agg(F.count(F.lit(1)).alias("filas"))


def _name_dimension(descriptors: DataFrame, column: str) -> DataFrame:
    names = descriptors.where(F.col(column).isNotNull()).select(F.col(column).alias("nombre")).distinct()
    return number_rows(names, [F.col("nombre")]).select("id", "nombre")


def extract_departments(descriptors: DataFrame) -> DataFrame:
    """Department dimension: distinct exact names, ids by code-point order."""
    return _name_dimension(descriptors, "departamento")


def extract_zones(descriptors: DataFrame) -> DataFrame:
    """Zone dimension: distinct exact names, ids by code-point order."""
    return _name_dimension(descriptors, "zonahidrografica")


def _closest_id(variants: str, name: str) -> Column:
    """Of ``variants``, named alike ignoring case, the id of the exact ``name``, or else the smallest."""
    exact = F.array_min(F.filter(variants, lambda v: v["nombre"] == F.col(name)))["id"]
    return F.coalesce(exact, F.array_min(F.transform(variants, lambda v: v["id"])))


def _lookup_id(names: DataFrame, name_col: str, dim: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the id of the ``dim`` row whose name equals ``name_col`` ignoring case.

    Of several such rows the one with the very same name counts, or else the smallest id.
    """
    folded = dim.groupBy(F.lower("nombre").alias("_folded")).agg(F.collect_set(F.struct("nombre", "id")).alias("_variants"))
    joined = names.join(folded, F.lower(F.col(name_col)) == F.col("_folded"), "left")
    return joined.withColumn(out, _closest_id("_variants", name_col)).drop("_folded", "_variants")


def place_keys(descriptors: DataFrame, departments: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (municipio, departamento, zona) names with department and zone ids."""
    places = descriptors.select("municipio", "departamento", "zonahidrografica").distinct()
    places = _lookup_id(places, "departamento", departments, "departamento_id")
    return _lookup_id(places, "zonahidrografica", zones, "zona_id")


def extract_municipalities(descriptors: DataFrame, departments: DataFrame, zones: DataFrame) -> DataFrame:
    """Municipality dimension, numbered by zone id, then name, then department id."""
    places = place_keys(descriptors, departments, zones).where(F.col("municipio").isNotNull())
    distinct = places.select(F.col("municipio").alias("nombre"), "departamento_id", "zona_id").distinct()
    numbered = number_rows(
        distinct,
        [F.col("zona_id").asc_nulls_last(), F.col("nombre").asc(), F.col("departamento_id").asc_nulls_last()],
    )
    return numbered.select("id", "nombre", "departamento_id", "zona_id")


def resolve_place_ids(
    descriptors: DataFrame, departments: DataFrame, zones: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """(municipio, departamento, zona) names with their three ids.

    The municipality matches by name ignoring case together with the
    department and zone ids; of several matches the exact name counts, or else the smallest id.
    """
    places = place_keys(descriptors, departments, zones)
    folded = municipalities.groupBy(
        F.lower("nombre").alias("_folded"), F.col("departamento_id").alias("_d"), F.col("zona_id").alias("_z")
    ).agg(F.collect_set(F.struct("nombre", "id")).alias("_variants"))
    cond = (
        (F.lower(F.col("municipio")) == F.col("_folded"))
        & (F.col("departamento_id") == F.col("_d"))
        & (F.col("zona_id") == F.col("_z"))
    )
    joined = places.join(folded, cond, "left").withColumn("municipio_id", _closest_id("_variants", "municipio"))
    return joined.select("municipio", "departamento", "zonahidrografica", "departamento_id", "zona_id", "municipio_id")


def resolve_feed_keys(raw: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Every feed row with its department, zone and municipality ids.

    The ids are resolved once per distinct place name triple; the feed is
    then joined to that small table with null-safe equality.
    """
    p = place_ids.select(
        F.col("municipio").alias("_m"),
        F.col("departamento").alias("_d"),
        F.col("zonahidrografica").alias("_z"),
        "departamento_id",
        "zona_id",
        "municipio_id",
    )
    cond = (
        F.col("municipio").eqNullSafe(F.col("_m"))
        & F.col("departamento").eqNullSafe(F.col("_d"))
        & F.col("zonahidrografica").eqNullSafe(F.col("_z"))
    )
    return raw.join(p, cond, "left").drop("_m", "_d", "_z")


@dataclass(frozen=True)
class StationExtraction:
    """The station dimension and the codes still described in more than one way."""

    stations: DataFrame
    conflicts: DataFrame


def extract_stations(repaired_descriptors: DataFrame, place_ids: DataFrame) -> StationExtraction:
    """Station dimension keyed by code, from descriptors of the repaired feed.

    For each code the (name, latitude, longitude) with the most feed rows
    wins; ties go to the smallest name, then latitude, then longitude.  Rows
    with a null name or coordinate do not compete.  ``municipio_id`` is the
    smallest municipality id among the winning combination's rows.
    """
    d = repaired_descriptors
    combos = d.groupBy("codigoestacion", "nombreestacion", "latitud", "longitud").agg(F.sum("filas").alias("filas"))
    competing = combos.where(
        F.col("nombreestacion").isNotNull() & F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    )
    best = competing.groupBy("codigoestacion").agg(
        F.min(F.struct((-F.col("filas")).alias("n"), "nombreestacion", "latitud", "longitud")).alias("w")
    ).select(
        "codigoestacion",
        F.col("w.nombreestacion").alias("nombre"),
        F.col("w.latitud").alias("latitud"),
        F.col("w.longitud").alias("longitud"),
    )
    with_place = d.join(place_ids, ["municipio", "departamento", "zonahidrografica"], "left")
    winners = with_place.join(
        best,
        (with_place.codigoestacion == best.codigoestacion)
        & (with_place.nombreestacion == best.nombre)
        & (with_place.latitud == best.latitud)
        & (with_place.longitud == best.longitud),
        "inner",
    ).groupBy(with_place.codigoestacion).agg(F.min("municipio_id").alias("municipio_id"))
    codes = d.where(F.col("codigoestacion").isNotNull()).select("codigoestacion").distinct()
    stations = (
        codes.join(best, "codigoestacion", "left")
        .join(winners, "codigoestacion", "left")
        .select(
            F.col("codigoestacion").alias("id"),
            "nombre",
            F.col("municipio_id").cast("int").alias("municipio_id"),
            "latitud",
            "longitud",
        )
    )
    conflicts = (
        combos.where(F.col("codigoestacion").isNotNull())
        .withColumn("variantes", F.count(F.lit(1)).over(Window.partitionBy("codigoestacion")))
        .where(F.col("variantes") > 1)
        .select("codigoestacion", "nombreestacion", "latitud", "longitud", F.col("filas").cast("bigint"), "variantes")
    )
    return StationExtraction(stations, conflicts)


def extract_sensors(descriptors: DataFrame) -> DataFrame:
    """Sensor dimension: per code, the description with the most feed rows.

    Ties go to the smallest text; null descriptions do not compete, and a
    code with only null descriptions gets a null name.
    """
    per_desc = descriptors.where(F.col("codigosensor").isNotNull()).groupBy("codigosensor", "descripcionsensor").agg(
        F.sum("filas").alias("filas")
    )
    best = per_desc.groupBy("codigosensor").agg(
        F.min(
            F.when(
                F.col("descripcionsensor").isNotNull(),
                F.struct((-F.col("filas")).alias("n"), F.col("descripcionsensor").alias("d")),
            )
        ).alias("w")
    )
    return best.select(F.col("codigosensor").alias("id"), F.col("w.d").alias("nombre"))


def distinct_readings(parsed: DataFrame) -> DataFrame:
    """Distinct (station, sensor, value, unit, time) readings of typed feed rows."""
    return parsed.select(
        F.col("codigoestacion").alias("estacion_id"),
        F.col("codigosensor").alias("sensor_id"),
        F.col("valorobservado").alias("valor"),
        F.col("unidadmedida").alias("unidad_medida"),
        "fecha",
    ).distinct()


def load_facts(parsed: DataFrame) -> DataFrame:
    """Fact table: each distinct reading once, ids 1..n by time, station, sensor, value, unit."""
    readings = distinct_readings(parsed)
    return assign_dense_ids(readings, FACT_ORDER).select(*FACT_COLUMNS)


# Reference SQL (DuckDB) for the cleaning operators over the raw feed view.
FEED_TIME_SQL = (
    "CASE WHEN regexp_full_match(fechaobservacion, "
    "'(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN try_strptime(fechaobservacion, '%m/%d/%Y %I:%M:%S %p') END"
)

PARSE_RAW_FEED_SQL = f"""
SELECT codigoestacion, codigosensor, fecha, valorobservado, unidadmedida, nombreestacion,
       departamento, municipio, zonahidrografica, latitud, longitud, descripcionsensor, fechacargue
FROM (SELECT *, {FEED_TIME_SQL} AS fecha FROM datos_provisionales)
WHERE codigoestacion IS NOT NULL AND codigosensor IS NOT NULL AND valorobservado IS NOT NULL
  AND unidadmedida IS NOT NULL AND fecha IS NOT NULL
"""

QUARANTINE_FEED_ROWS_SQL = f"""
SELECT codigoestacion, codigosensor, fechaobservacion, valorobservado, unidadmedida, fechacargue, motivos
FROM (
  SELECT *, list_filter([
      CASE WHEN codigoestacion IS NULL THEN 'estacion_nula' END,
      CASE WHEN codigosensor IS NULL THEN 'sensor_nulo' END,
      CASE WHEN valorobservado IS NULL THEN 'valor_nulo' END,
      CASE WHEN unidadmedida IS NULL THEN 'unidad_nula' END,
      CASE WHEN fechaobservacion IS NULL THEN 'fecha_nula' END,
      CASE WHEN fechaobservacion IS NOT NULL AND ({FEED_TIME_SQL}) IS NULL THEN 'fecha_invalida' END
    ], lambda x: x IS NOT NULL) AS motivos
  FROM datos_provisionales)
WHERE len(motivos) > 0
"""

DEDUPLICATE_RAW_FEED_SQL = """
SELECT codigoestacion, codigosensor, fechaobservacion, valorobservado, nombreestacion, departamento,
       municipio, zonahidrografica, latitud, longitud, descripcionsensor, unidadmedida,
       min(fechacargue) AS fechacargue
FROM datos_provisionales
GROUP BY ALL
"""

REPAIR_STATION_NAMES_SQL = """
SELECT codigoestacion,
       CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN 'AEROPUERTO LOS ALMENDROS' ELSE nombreestacion END AS nombreestacion,
       CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN 6.3181944 ELSE latitud END AS latitud,
       CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN -75.4602778 ELSE longitud END AS longitud,
       codigosensor, fechaobservacion, valorobservado, fechacargue
FROM datos_provisionales
"""

EXTRACT_DEPARTMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nombre) AS INTEGER) AS id, nombre
FROM (SELECT DISTINCT departamento AS nombre FROM datos_provisionales WHERE departamento IS NOT NULL)
"""

EXTRACT_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nombre) AS INTEGER) AS id, nombre
FROM (SELECT DISTINCT zonahidrografica AS nombre FROM datos_provisionales WHERE zonahidrografica IS NOT NULL)
"""

_DIMS_CTE_SQL = """
WITH dep AS (
  SELECT CAST(row_number() OVER (ORDER BY nombre) AS INTEGER) AS id, nombre
  FROM (SELECT DISTINCT departamento AS nombre FROM datos_provisionales WHERE departamento IS NOT NULL)),
zon AS (
  SELECT CAST(row_number() OVER (ORDER BY nombre) AS INTEGER) AS id, nombre
  FROM (SELECT DISTINCT zonahidrografica AS nombre FROM datos_provisionales WHERE zonahidrografica IS NOT NULL)),
places AS (
  SELECT DISTINCT p.municipio, p.departamento, p.zonahidrografica, d.id AS departamento_id, z.id AS zona_id
  FROM (SELECT DISTINCT municipio, departamento, zonahidrografica FROM datos_provisionales) p
  LEFT JOIN dep d ON p.departamento = d.nombre
  LEFT JOIN zon z ON p.zonahidrografica = z.nombre),
mun AS (
  SELECT CAST(row_number() OVER (ORDER BY zona_id NULLS LAST, nombre, departamento_id NULLS LAST) AS INTEGER) AS id,
         nombre, departamento_id, zona_id
  FROM (SELECT DISTINCT municipio AS nombre, departamento_id, zona_id FROM places WHERE municipio IS NOT NULL)),
place_ids AS (
  SELECT p.*, m.id AS municipio_id FROM places p
  LEFT JOIN mun m ON p.municipio = m.nombre
    AND p.departamento_id = m.departamento_id AND p.zona_id = m.zona_id)
"""

EXTRACT_MUNICIPALITIES_SQL = _DIMS_CTE_SQL + "SELECT id, nombre, departamento_id, zona_id FROM mun"

RESOLVE_FEED_KEYS_SQL = _DIMS_CTE_SQL + """
SELECT r.codigoestacion, r.fechaobservacion, r.departamento, r.zonahidrografica, r.municipio,
       p.departamento_id, p.zona_id, p.municipio_id, r.fechacargue
FROM datos_provisionales r
LEFT JOIN place_ids p ON r.municipio IS NOT DISTINCT FROM p.municipio
  AND r.departamento IS NOT DISTINCT FROM p.departamento
  AND r.zonahidrografica IS NOT DISTINCT FROM p.zonahidrografica
"""

EXTRACT_STATIONS_SQL = _DIMS_CTE_SQL + """,
rep AS (
  SELECT codigoestacion, municipio, departamento, zonahidrografica,
    CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN 'AEROPUERTO LOS ALMENDROS' ELSE nombreestacion END AS nombreestacion,
    CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN 6.3181944 ELSE latitud END AS latitud,
    CASE WHEN upper(nombreestacion) LIKE '%LOS ALMENDROS%' THEN -75.4602778 ELSE longitud END AS longitud
  FROM datos_provisionales),
combos AS (
  SELECT codigoestacion, nombreestacion, latitud, longitud, count(*) AS filas
  FROM rep WHERE nombreestacion IS NOT NULL AND latitud IS NOT NULL AND longitud IS NOT NULL
  GROUP BY ALL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY codigoestacion ORDER BY filas DESC, nombreestacion, latitud, longitud) AS rn
    FROM combos) WHERE rn = 1),
mids AS (
  SELECT b.codigoestacion, min(pi.municipio_id) AS municipio_id
  FROM rep r JOIN best b ON r.codigoestacion = b.codigoestacion AND r.nombreestacion = b.nombreestacion
    AND r.latitud = b.latitud AND r.longitud = b.longitud
  LEFT JOIN place_ids pi ON r.municipio IS NOT DISTINCT FROM pi.municipio
    AND r.departamento IS NOT DISTINCT FROM pi.departamento
    AND r.zonahidrografica IS NOT DISTINCT FROM pi.zonahidrografica
  GROUP BY b.codigoestacion)
SELECT c.codigoestacion AS id, b.nombreestacion AS nombre, CAST(m.municipio_id AS INTEGER) AS municipio_id,
       b.latitud, b.longitud
FROM (SELECT DISTINCT codigoestacion FROM datos_provisionales WHERE codigoestacion IS NOT NULL) c
LEFT JOIN best b USING (codigoestacion)
LEFT JOIN mids m USING (codigoestacion)
"""

EXTRACT_SENSORS_SQL = """
WITH per AS (
  SELECT codigosensor, descripcionsensor, count(*) AS n FROM datos_provisionales
  WHERE codigosensor IS NOT NULL GROUP BY ALL),
best AS (
  SELECT codigosensor, descripcionsensor FROM (
    SELECT *, row_number() OVER (PARTITION BY codigosensor ORDER BY n DESC, descripcionsensor) AS rn
    FROM per WHERE descripcionsensor IS NOT NULL) WHERE rn = 1)
SELECT c.codigosensor AS id, b.descripcionsensor AS nombre
FROM (SELECT DISTINCT codigosensor FROM datos_provisionales WHERE codigosensor IS NOT NULL) c
LEFT JOIN best b USING (codigosensor)
"""

LOAD_FACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fecha, estacion_id, sensor_id, valor, unidad_medida) AS BIGINT) AS id,
       estacion_id, sensor_id, valor, unidad_medida, fecha
FROM (
  SELECT DISTINCT codigoestacion AS estacion_id, codigosensor AS sensor_id, valorobservado AS valor,
         unidadmedida AS unidad_medida, fecha
  FROM ({PARSE_RAW_FEED_SQL}))
"""
