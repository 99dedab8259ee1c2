"""Reading documents and the relational-to-document migration.

Document ids are a hash of collection name and source id, so every
collection, and every reference to it, is computed independently of the
others: a reference is the parent's id, computed from its code.  Children are
joined with the distinct parent codes and their ids, which the planner
broadcasts when they are small and otherwise shuffles with skew splitting for
hot stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.functions.ids import document_id
from isoterma.functions.json import document_time_text
from isoterma.functions.time import instant_to_utc_wall_clock, month_start, wall_clock_as_utc
from isoterma.operators.validation import READING_FIELDS, document_rules, field_checks

DIMENSION_COLLECTIONS = ["departamentos", "zonas", "municipios", "estaciones", "sensores"]


def code_text(c: Column | str) -> Column:
    """A source id as text: integers in decimal, codes as given."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def assign_document_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(coleccion, codigo, _id) for every row of the given dimension tables."""
    frames = [
        df.select(F.lit(name).alias("coleccion"), code_text("id").alias("codigo")).withColumn(
            "_id", document_id(F.col("coleccion"), F.col("codigo"))
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def reference(child: DataFrame, column: str, parent: DataFrame, parent_collection: str, out: str) -> DataFrame:
    """Add the parent's document id as ``out``; NULL when no parent has the id in ``column``.

    Document ids are hashed once per parent, not for each child.
    """
    key = f"_pid_{out}"
    parents = parent.select(F.col("id").alias(key)).distinct().withColumn(out, document_id(parent_collection, code_text(key)))
    return child.join(parents, child[column] == F.col(key), "left").drop(key)


def migrate_departments(departments: DataFrame) -> DataFrame:
    return departments.select(document_id("departamentos", code_text("id")).alias("_id"), "nombre")


def migrate_zones(zones: DataFrame) -> DataFrame:
    return zones.select(document_id("zonas", code_text("id")).alias("_id"), "nombre")


def migrate_sensors(sensors: DataFrame) -> DataFrame:
    return sensors.select(document_id("sensores", code_text("id")).alias("_id"), "nombre")


def migrate_municipalities(municipalities: DataFrame, departments: DataFrame, zones: DataFrame) -> DataFrame:
    """Municipality documents referencing their department and zone documents."""
    m = municipalities.select(
        document_id("municipios", code_text("id")).alias("_id"),
        "nombre",
        F.col("departamento_id").alias("_dep"),
        F.col("zona_id").alias("_zon"),
    )
    m = reference(m, "_dep", departments, "departamentos", "departamento_id")
    m = reference(m, "_zon", zones, "zonas", "zona_id")
    return m.select("_id", "nombre", "departamento_id", "zona_id")


def migrate_stations(stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Station documents referencing their municipality document; the code is dropped."""
    s = stations.select(
        document_id("estaciones", code_text("id")).alias("_id"),
        "nombre",
        "latitud",
        "longitud",
        F.col("municipio_id").alias("_mun"),
    )
    s = reference(s, "_mun", municipalities, "municipios", "municipio_id")
    return s.select("_id", "nombre", "latitud", "longitud", "municipio_id")


def migrate_readings(obs: DataFrame, stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Reading documents: wall-clock time read as UTC, station and sensor by document id."""
    r = obs.select(
        document_id("observaciones", code_text("id")).alias("_id"),
        "valor",
        "unidad_medida",
        wall_clock_as_utc("fecha").alias("fecha"),
        F.col("estacion_id").alias("_est"),
        F.col("sensor_id").alias("_sen"),
    )
    r = reference(r, "_est", stations, "estaciones", "estacion_id")
    r = reference(r, "_sen", sensors, "sensores", "sensor_id")
    return r.select("_id", "valor", "unidad_medida", "fecha", "estacion_id", "sensor_id")


# Newest readings that a station's document holds.
NEWEST_READINGS = 5


def station_documents(
    stations: DataFrame, municipalities: DataFrame, zones: DataFrame, departments: DataFrame, sensors: DataFrame, obs: DataFrame
) -> DataFrame:
    """One document per station, with its place, its sensors and its newest readings nested inside."""

    def named(df: DataFrame, key: str, name: str) -> DataFrame:
        return F.broadcast(df.select(F.col("id").alias(key), F.col("nombre").alias(name)))

    places = municipalities.join(named(zones, "zona_id", "zona"), "zona_id", "left")
    places = places.join(named(departments, "departamento_id", "departamento"), "departamento_id", "left")
    places = F.broadcast(places.select(F.col("id").alias("municipio_id"), F.col("nombre").alias("municipio"), "zona", "departamento"))

    used = obs.where("sensor_id is not null").select("estacion_id", "sensor_id").distinct()
    used = used.join(named(sensors, "sensor_id", "_sensor"), "sensor_id", "left").groupBy("estacion_id")
    used = used.agg(F.array_sort(F.collect_list(F.struct(F.col("sensor_id").alias("codigo"), F.col("_sensor").alias("nombre")))).alias("sensores"))

    newest = Window.partitionBy("estacion_id").orderBy(F.col("fecha").desc(), "id")
    ranked = obs.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= NEWEST_READINGS)
    readings = F.array_sort(F.collect_list(F.struct("_place", "fecha", "valor", "unidad_medida")))
    latest = ranked.groupBy("estacion_id").agg(readings.alias("_latest")).select(
        "estacion_id", F.transform("_latest", lambda r: F.struct(r["fecha"].alias("fecha"), r["valor"].alias("valor"), r["unidad_medida"].alias("unidad_medida"))).alias("ultimas_lecturas")
    )

    s = stations.withColumnRenamed("id", "estacion_id").join(places, "municipio_id", "left")
    s = s.join(used, "estacion_id", "left").join(latest, "estacion_id", "left")
    return s.select(
        F.col("estacion_id").alias("codigo"),
        "nombre",
        F.struct("municipio", "zona", "departamento", "latitud", "longitud").alias("ubicacion"),
        F.coalesce("sensores", F.array().cast("array<struct<codigo:string,nombre:string>>")).alias("sensores"),
        F.coalesce("ultimas_lecturas", F.array().cast("array<struct<fecha:timestamp_ntz,valor:double,unidad_medida:string>>")).alias("ultimas_lecturas"),
    )


def to_export_shape(obs: DataFrame) -> DataFrame:
    """Fact rows as import documents: ids renamed to codes, time as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return obs.select(
        F.col("id").alias("codigo"),
        F.col("estacion_id").alias("estacion_codigo"),
        F.col("sensor_id").alias("sensor_codigo"),
        "valor",
        "unidad_medida",
        # The text of a wall-clock time does not pass through the session's time zone, where an hour may be missing.
        F.concat(F.replace(F.substring(F.col("fecha").cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z")).alias("fecha"),
    )


def typed_fields(checked: DataFrame) -> list[Column]:
    """Typed reading fields from the staged columns of ``validation.field_checks``."""

    def value(f: str, kinds: tuple[str, ...], as_type: str) -> Column:
        return F.when(F.col(f"_tipo_{f}").isin(*kinds), F.try_variant_get(F.col(f"_v_{f}"), "$", as_type))

    return [
        value("codigo", ("integer",), "bigint").alias("codigo"),
        value("estacion_codigo", ("string",), "string").alias("estacion_codigo"),
        value("sensor_codigo", ("string",), "string").alias("sensor_codigo"),
        value("valor", ("integer", "decimal"), "double").alias("valor"),
        value("unidad_medida", ("string",), "string").alias("unidad_medida"),
        document_time_text(value("fecha", ("string",), "string")).alias("fecha"),
    ]


def read_json_documents(docs: DataFrame) -> DataFrame:
    """Typed fields of raw reading documents; a missing or mistyped field is NULL."""
    checked = field_checks(docs)
    keys = F.json_object_keys(F.col("documento"))
    others = F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*[F.lit(f) for f in READING_FIELDS]))
    extra = F.when(F.col("_doc").isNotNull(), F.array_sort(others))
    return checked.select("doc_id", *typed_fields(checked), extra.alias("campos_extra"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Raw documents with their typed fields, broken rules and verdict, parsed once."""
    checked = field_checks(docs)
    rules = document_rules(checked)
    return checked.select(
        "doc_id", "archivo", "recibido", "documento", *typed_fields(checked), rules.alias("reglas")
    ).withColumn("valido", F.size("reglas") == 0)


def reconcile_migration(obs: DataFrame, migrated: DataFrame) -> DataFrame:
    """Rows per station and month before and after the migration.

    The source side groups on station code and wall-clock month; the
    migrated side on station document id and UTC month.  Both are small
    aggregates; the source codes are turned into document ids to join them.
    """
    source = obs.groupBy("estacion_id", month_start("fecha").alias("mes")).agg(F.count(F.lit(1)).alias("filas_origen"))
    target = migrated.where(F.col("estacion_id").isNotNull()).groupBy(
        F.col("estacion_id").alias("_doc_id"), month_start(instant_to_utc_wall_clock("fecha")).alias("_mes")
    ).agg(F.count(F.lit(1)).alias("filas_destino"))
    keyed = source.withColumn("_doc_id", document_id("estaciones", F.col("estacion_id")))
    joined = keyed.join(
        target, (keyed["_doc_id"] == target["_doc_id"]) & (keyed["mes"] == target["_mes"]), "left"
    )
    return joined.select(
        "estacion_id",
        "mes",
        "filas_origen",
        F.coalesce("filas_destino", F.lit(0)).cast("bigint").alias("filas_destino"),
        (F.col("filas_origen") == F.coalesce("filas_destino", F.lit(0))).alias("iguales"),
    )


# Reference SQL (DuckDB) over the table views.

_DOC_ID_SQL = "substr(sha256('{c}:' || CAST({v} AS VARCHAR)), 1, 24)"

ASSIGN_DOCUMENT_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS coleccion, CAST(id AS VARCHAR) AS codigo, {_DOC_ID_SQL.format(c=t, v='id')} AS _id FROM {t}"
    for t in DIMENSION_COLLECTIONS
)

MIGRATE_MUNICIPALITY_DOCUMENTS_SQL = f"""
SELECT {_DOC_ID_SQL.format(c='municipios', v='m.id')} AS _id, m.nombre,
       CASE WHEN d.id IS NOT NULL THEN {_DOC_ID_SQL.format(c='departamentos', v='d.id')} END AS departamento_id,
       CASE WHEN z.id IS NOT NULL THEN {_DOC_ID_SQL.format(c='zonas', v='z.id')} END AS zona_id
FROM municipios m
LEFT JOIN departamentos d ON m.departamento_id = d.id
LEFT JOIN zonas z ON m.zona_id = z.id
"""

MIGRATE_STATION_DOCUMENTS_SQL = f"""
SELECT {_DOC_ID_SQL.format(c='estaciones', v='e.id')} AS _id, e.nombre, e.latitud, e.longitud,
       CASE WHEN m.id IS NOT NULL THEN {_DOC_ID_SQL.format(c='municipios', v='m.id')} END AS municipio_id
FROM estaciones e LEFT JOIN municipios m ON e.municipio_id = m.id
"""

MIGRATE_TO_DOCUMENTS_SQL = f"""
SELECT {_DOC_ID_SQL.format(c='observaciones', v='o.id')} AS _id, o.valor, o.unidad_medida,
       timezone('UTC', o.fecha) AS fecha,
       CASE WHEN e.id IS NOT NULL THEN {_DOC_ID_SQL.format(c='estaciones', v='e.id')} END AS estacion_id,
       CASE WHEN s.id IS NOT NULL THEN {_DOC_ID_SQL.format(c='sensores', v='s.id')} END AS sensor_id
FROM observaciones o
LEFT JOIN (SELECT DISTINCT id FROM estaciones) e ON o.estacion_id = e.id
LEFT JOIN (SELECT DISTINCT id FROM sensores) s ON o.sensor_id = s.id
"""

EXPORT_DOCUMENTS_SQL = """
SELECT id AS codigo, estacion_id AS estacion_codigo, sensor_id AS sensor_codigo, valor, unidad_medida,
       strftime(fecha, '%Y-%m-%dT%H:%M:%SZ') AS fecha
FROM observaciones
"""

WRITE_TIMESERIES_COLLECTION_SQL = """
SELECT id, estacion_id, sensor_id, valor, unidad_medida, fecha, CAST(date_trunc('month', fecha) AS DATE) AS mes
FROM observaciones
"""

RECONCILE_MIGRATION_SQL = """
SELECT estacion_id, CAST(date_trunc('month', fecha) AS DATE) AS mes, count(*) AS filas_origen,
       count(*) FILTER (WHERE estacion_id IN (SELECT id FROM estaciones)) AS filas_destino,
       count(*) = count(*) FILTER (WHERE estacion_id IN (SELECT id FROM estaciones)) AS iguales
FROM observaciones GROUP BY ALL
"""

_JSON_KIND_SQL = (
    "CASE json_type(documento, '$.\"{f}\"') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' "
    "WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END"
)

_DOC_TIME_SQL = (
    "CASE WHEN {k} = 'string' AND regexp_full_match(documento ->> '$.fecha', "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?') "
    "THEN try_strptime(substr(documento ->> '$.fecha', 1, 10) || ' ' || substr(documento ->> '$.fecha', 12, 8), "
    "'%Y-%m-%d %H:%M:%S') END"
)

READ_JSON_DOCUMENTS_SQL = f"""
SELECT doc_id,
  CASE WHEN {_JSON_KIND_SQL.format(f='codigo')} = 'integer' THEN CAST(documento ->> '$.codigo' AS BIGINT) END AS codigo,
  CASE WHEN {_JSON_KIND_SQL.format(f='estacion_codigo')} = 'string' THEN documento ->> '$.estacion_codigo' END AS estacion_codigo,
  CASE WHEN {_JSON_KIND_SQL.format(f='sensor_codigo')} = 'string' THEN documento ->> '$.sensor_codigo' END AS sensor_codigo,
  CASE WHEN {_JSON_KIND_SQL.format(f='valor')} IN ('integer', 'decimal') THEN CAST(documento ->> '$.valor' AS DOUBLE) END AS valor,
  CASE WHEN {_JSON_KIND_SQL.format(f='unidad_medida')} = 'string' THEN documento ->> '$.unidad_medida' END AS unidad_medida,
  timezone('UTC', {_DOC_TIME_SQL.format(k=_JSON_KIND_SQL.format(f='fecha'))}) AS fecha,
  list_sort(list_filter(json_keys(documento), lambda k: k NOT IN {tuple(READING_FIELDS)})) AS campos_extra
FROM mediciones_json
"""

_FIELD_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT doc_id, '{f}' AS campo, json_exists(documento, '$.\"{f}\"') AS presente, "
    f"{_JSON_KIND_SQL.format(f=f)} AS tipo, "
    + (
        f"{_JSON_KIND_SQL.format(f=f)} = 'integer'"
        if f == "codigo"
        else f"{_JSON_KIND_SQL.format(f=f)} IN ('integer', 'decimal')"
        if f == "valor"
        else f"({_DOC_TIME_SQL.format(k=_JSON_KIND_SQL.format(f=f))}) IS NOT NULL"
        if f == "fecha"
        else f"{_JSON_KIND_SQL.format(f=f)} = 'string'"
    )
    + " AS ok FROM mediciones_json"
    for f in READING_FIELDS
)

CHECK_REQUIRED_FIELDS_SQL = f"SELECT doc_id, campo FROM ({_FIELD_CHECKS_SQL}) WHERE NOT presente"

CHECK_FIELD_TYPES_SQL = f"SELECT doc_id, campo, tipo FROM ({_FIELD_CHECKS_SQL}) WHERE presente AND NOT coalesce(ok, false)"

VALIDATE_READING_DOCUMENTS_SQL = f"""
WITH c AS ({_FIELD_CHECKS_SQL}),
r AS (
  SELECT doc_id, CASE WHEN NOT presente THEN 'requerido:' || campo WHEN NOT coalesce(ok, false) THEN 'tipo:' || campo END AS regla FROM c
  UNION ALL
  SELECT doc_id, 'longitud:unidad_medida' FROM mediciones_json
  WHERE json_type(documento, '$.unidad_medida') = 'VARCHAR' AND length(documento ->> '$.unidad_medida') < 2
  UNION ALL
  SELECT doc_id, 'rango:valor' FROM mediciones_json
  WHERE json_type(documento, '$.valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND NOT (CAST(documento ->> '$.valor' AS DOUBLE) BETWEEN -50 AND 100))
SELECT doc_id, coalesce(len(list(regla) FILTER (WHERE regla IS NOT NULL)), 0) = 0 AS valido,
       coalesce(list_sort(list(regla) FILTER (WHERE regla IS NOT NULL)), []) AS reglas
FROM r GROUP BY doc_id
"""
