"""Jobs that load, repair and merge the raw feed into the station model.

Each job takes ``(spark, tables_dir)``.  Jobs that write keep their output
in a committed store under the session's shared checkpoint folder, one store
per job and input folder: a rerun writes a new version and commits it, so a
stop half-way leaves the previous output in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from isoterma import schemas
from isoterma.functions.time import parse_feed_time
from isoterma.operators import cleaning, conflicts, quality
from isoterma.operators.cleaning import DEFAULT_STATION_REPAIRS
from isoterma.operators.keys import assign_dense_ids
from isoterma.operators.outliers import (
    STATION_MONTH_STATS_SQL,
    STATS_COLUMNS,
    detect_outliers,
    mergeable_stats,
    value_counts,
)
from isoterma.operators.validation import ModelTables, validate_relational_model
from isoterma.plans.tables import StationTables
from isoterma.sources.files import export_csv, read_dimension_csv
from isoterma.sources.monthly import MONTH, MonthlyTable
from isoterma.sources.store import BatchLog, VersionedStore, ensure_checkpoint_dir, files_state, new_version, shared_dir, source_key
from isoterma.sources.tables import table_path


def _store(spark: SparkSession, job: str, tables_dir: str) -> VersionedStore:
    return VersionedStore(spark, shared_dir(spark, job, source_key(tables_dir)))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StationTables(spark, tables_dir).datos_provisionales


def parse_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a parsed wall-clock time and every required field."""
    return cleaning.parse_raw_feed(_feed(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows a load rejects, with the reasons."""
    return cleaning.quarantine_feed_rows(_feed(spark, tables_dir))


def deduplicate_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct source row, at its first publication time."""
    return cleaning.deduplicate_raw_feed(_feed(spark, tables_dir))


def repair_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows after the default station repair rule."""
    return cleaning.repair_station_names(_feed(spark, tables_dir))


def _descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.feed_descriptors(_feed(spark, tables_dir))


def extract_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department dimension of the feed."""
    return cleaning.extract_departments(_descriptors(spark, tables_dir))


def extract_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension of the feed."""
    return cleaning.extract_zones(_descriptors(spark, tables_dir))


def extract_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality dimension of the feed."""
    d = _descriptors(spark, tables_dir)
    return cleaning.extract_municipalities(d, cleaning.extract_departments(d), cleaning.extract_zones(d))


def _place_ids(descriptors: DataFrame) -> DataFrame:
    deps = cleaning.extract_departments(descriptors)
    zones = cleaning.extract_zones(descriptors)
    munis = cleaning.extract_municipalities(descriptors, deps, zones)
    return cleaning.resolve_place_ids(descriptors, deps, zones, munis)


def extract_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension of the repaired feed.

    The codes that still have several spellings or positions after the repair
    are stored beside it, as table ``conflictos_estacion``.
    """
    ensure_checkpoint_dir(spark)
    d = _descriptors(spark, tables_dir).checkpoint()
    repaired = cleaning.apply_station_repairs(d, DEFAULT_STATION_REPAIRS)
    found = cleaning.extract_stations(repaired, _place_ids(d))
    store = _store(spark, "extract_stations", tables_dir)
    version = store.commit({"estaciones": found.stations, "conflictos_estacion": found.conflicts})
    return store.read("estaciones", version=version)


def extract_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor dimension of the feed."""
    return cleaning.extract_sensors(_descriptors(spark, tables_dir))


def load_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table of the feed with dense ids."""
    ensure_checkpoint_dir(spark)
    return cleaning.load_facts(cleaning.parse_raw_feed(_feed(spark, tables_dir)))


def resolve_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with department, zone and municipality ids."""
    ensure_checkpoint_dir(spark)
    raw = _feed(spark, tables_dir)
    keyed = cleaning.resolve_feed_keys(raw, _place_ids(cleaning.feed_descriptors(raw).checkpoint()))
    return keyed.select(
        "codigoestacion",
        "fechaobservacion",
        "departamento",
        "zonahidrografica",
        "municipio",
        "departamento_id",
        "zona_id",
        "municipio_id",
        "fechacargue",
    )


def station_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes described in more than one way in the raw feed."""
    return conflicts.station_spelling_conflicts(_feed(spark, tables_dir))


def municipality_zone_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities the feed places in more than one zone."""
    return conflicts.municipality_zone_conflicts(_feed(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instants with more than one value for a station and sensor."""
    return conflicts.conflicting_readings(StationTables(spark, tables_dir).observaciones)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical feed rows on the eight descriptive columns."""
    return quality.duplicate_readings(_feed(spark, tables_dir))


def duplicate_rate_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of repeated feed rows per station."""
    return quality.duplicate_rate_by_station(_feed(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station repeats, rejects, implausible values and late rows."""
    return quality.feed_quality_report(_feed(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows and worst delay per station and month."""
    return quality.late_arrival_report(_feed(spark, tables_dir))


MODEL_COUNT_ORDER = ["departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones", "rechazadas"]


def normalize_tables(raw: DataFrame, rules=DEFAULT_STATION_REPAIRS) -> dict[str, DataFrame]:
    """The six model tables, the quarantine and the remaining spelling conflicts of a feed.

    The descriptive aggregate of the feed is checkpointed once to the shared
    checkpoint folder; all five dimensions read it instead of rescanning the
    feed.
    """
    descriptors = cleaning.feed_descriptors(raw).checkpoint(eager=True)
    deps = cleaning.extract_departments(descriptors)
    zones = cleaning.extract_zones(descriptors)
    munis = cleaning.extract_municipalities(descriptors, deps, zones)
    place_ids = cleaning.resolve_place_ids(descriptors, deps, zones, munis)
    repaired = cleaning.apply_station_repairs(descriptors, rules)
    stations = cleaning.extract_stations(repaired, place_ids)
    return {
        "departamentos": deps,
        "zonas": zones,
        "municipios": munis,
        "estaciones": stations.stations,
        "sensores": cleaning.extract_sensors(descriptors),
        "observaciones": cleaning.load_facts(cleaning.parse_raw_feed(raw)),
        "rechazadas": cleaning.quarantine_feed_rows(raw),
        "conflictos_estacion": stations.conflicts,
    }


#: Rules that must hold before a load is written.
KEY_RULES = ("primary_key", "unique", "foreign_key")


def normalize_feed(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Whole load of the raw feed into the six-table model, with row counts.

    The keys of all six tables are checked first. With ``strict`` any violation
    stops the load before a file is written. Otherwise the tables, the quarantine,
    the remaining station spelling conflicts and the violations are written and
    committed together, replacing the previous load as one unit. Rows and nulls
    are counted while the tables are written, so none is read again.
    """
    ensure_checkpoint_dir(spark)
    tables = normalize_tables(_feed(spark, tables_dir))
    names = MODEL_COUNT_ORDER[:6]
    tables |= {name: tables[name].checkpoint() for name in names if name != "observaciones"}
    model = ModelTables(**{name: tables[name] for name in names})
    broken = validate_relational_model(model, strict=strict, rules=KEY_RULES).checkpoint()
    counts = {name: Observation(name) for name in MODEL_COUNT_ORDER}

    def writer(name: str, df: DataFrame):
        if name in counts:
            nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if name in names]
            df = df.observe(counts[name], F.count(F.lit(1)).alias("filas"), *nulls)
        return lambda path: df.write.mode("errorifexists").parquet(path)

    def write_violations(path: str) -> None:
        nulls = [(name, "not_null", column, None, n) for name in names for column, n in counts[name].get.items() if column != "filas" and n]
        broken.unionByName(spark.createDataFrame(nulls, broken.schema)).write.mode("errorifexists").parquet(path)

    writers = {name: writer(name, df) for name, df in tables.items()}
    _store(spark, "normalize_feed", tables_dir).commit_with(writers | {"violaciones": write_violations})
    return spark.createDataFrame([(name, counts[name].get["filas"]) for name in MODEL_COUNT_ORDER], "tabla string, filas long")


def new_readings(facts: DataFrame, parsed_feed: DataFrame, first_id: int) -> DataFrame:
    """Distinct feed readings that match no stored fact, numbered from ``first_id``.

    Readings and facts are grouped by the full five-column key, which shuffles
    evenly even when one station dominates, and needs no sorting. Feed
    readings have no nulls, so a fact with one matches none.
    """
    readings = cleaning.distinct_readings(parsed_feed).withColumn("_stored", F.lit(False))
    known = facts.select(*cleaning.FACT_KEY, F.lit(True).alias("_stored"))
    groups = readings.unionByName(known).groupBy(*cleaning.FACT_KEY).agg(F.bool_or("_stored").alias("_stored"))
    fresh = groups.where(~F.col("_stored")).drop("_stored")
    return assign_dense_ids(fresh, cleaning.FACT_ORDER, first_id=first_id).select(*cleaning.FACT_COLUMNS)


#: Year and month of a stored reading, as in 202403; the merged facts are partitioned by it.
PERIOD = "periodo"


def with_period(readings: DataFrame) -> DataFrame:
    return readings.withColumn(PERIOD, (F.year("fecha") * 100 + F.month("fecha")).cast("int"))


def in_periods_of(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored facts of the months that a raw feed has; no other month's files are read.

    Observation times are parsed once per month and year found in their text, not for each row.
    """
    text = F.col("fechaobservacion")
    months = feed.select(F.concat(F.substring(text, 1, 2), F.lit("/01"), F.substring(text, 6, 5), F.lit(" 12:00:00 AM")).alias("fecha")).distinct()
    found = with_period(months.withColumn("fecha", parse_feed_time("fecha"))).select(PERIOD).collect()
    return facts.where(F.col(PERIOD).isin([r[PERIOD] for r in found if r[PERIOD] is not None]))


def carried_readings(added: DataFrame, facts: DataFrame, last_id: int) -> DataFrame:
    """Readings merged earlier that a new state of the fact table lacks.

    They keep their ids where these are larger than ``last_id``, the largest of
    the fact table; the others get new ones after all of them.
    """
    missing = added.join(facts.select(*cleaning.FACT_KEY), cleaning.FACT_KEY, "left_anti").select(*cleaning.FACT_COLUMNS).checkpoint()
    free = F.col("id") > last_id
    largest = missing.where(free).agg(F.max("id").alias("m")).first()["m"] or last_id
    renumbered = assign_dense_ids(missing.where(~free).drop("id"), cleaning.FACT_ORDER, first_id=largest + 1)
    return missing.where(free).unionByName(renumbered.select(*cleaning.FACT_COLUMNS))


MERGE_START = "estado string, carpeta string"


def merged_facts(spark: SparkSession, tables_dir: str) -> BatchLog:
    """The stored fact table, after adding the feed readings that it lacks.

    Batch 0 is the folder's ``observaciones``; each merge that finds new
    readings appends them as one more batch and rewrites nothing. When the
    files of ``observaciones`` change, a new table starts from them and takes
    over the readings merged so far, also those that the feed no longer has.
    """
    ensure_checkpoint_dir(spark)
    t = StationTables(spark, tables_dir)
    base = t.observaciones.select(*cleaning.FACT_COLUMNS)
    stored = with_period(base)
    root = shared_dir(spark, "merged_facts", source_key(tables_dir))
    starts = VersionedStore(spark, f"{root}/inicio")
    state = files_state(spark, table_path(tables_dir, "observaciones"))
    last = starts.read("inicio").first() if starts.has() else None
    if last is not None and last["estado"] == state:
        table = BatchLog(spark, f"{root}/{last['carpeta']}", stored.schema)
    else:
        folder = new_version()
        table = BatchLog(spark, f"{root}/{folder}", stored.schema)
        table.append(0, stored, id_column="id", partition_by=[PERIOD])
        if last is not None:
            added = BatchLog(spark, f"{root}/{last['carpeta']}", stored.schema).read(after=0)
            carried = carried_readings(added, base, table.max_id())
            table.append(1, with_period(carried), id_column="id", partition_by=[PERIOD])
        starts.commit({"inicio": spark.createDataFrame([(state, folder)], MERGE_START)})
    feed = t.datos_provisionales
    added = new_readings(in_periods_of(table.read(), feed), cleaning.parse_raw_feed(feed), table.max_id() + 1)
    if not added.isEmpty():
        table.append(table.last_batch() + 1, with_period(added), id_column="id", partition_by=[PERIOD])
    return table


def merge_feed_into_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's readings into the stored fact table and return all of it.

    A rerun, or a restart after a stop, adds nothing twice.
    """
    return merged_facts(spark, tables_dir).read().select(*cleaning.FACT_COLUMNS)


MERGEABLE_STATS = StructType(
    [
        StructField("estacion_id", StringType()),
        *[StructField(c, DoubleType()) for c in STATS_COLUMNS[2:]],
        StructField("valores", ArrayType(StructType([StructField("valor", DoubleType()), StructField("n", LongType())]))),
    ]
)


def incremental_station_month_stats(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Keep the stored station-month statistics current with the merged fact table.

    Each version names the last batch of facts that it covers. Only readings of
    later batches are read; their values are added to the stored value counts
    of the months that they touch.
    """
    facts = merged_facts(spark, tables_dir)
    stats = MonthlyTable(spark, f"{facts.root}/estadisticas", MERGEABLE_STATS)
    latest, last = stats.latest(), facts.last_batch()
    covered = int(latest["covers"]) if latest else -1
    if covered < last:
        added = value_counts(facts.read(after=covered)).checkpoint()
        months = [r[MONTH] for r in added.select(MONTH).distinct().collect()]
        old = stats.read(months).select("estacion_id", MONTH, F.inline("valores"))
        stats.replace(mergeable_stats(old.unionByName(added)), ["estacion_id"], months, covers=str(last))
        stats.remove_superseded()
    months = [m for m in stats.months() if m.year == year]
    return stats.read(months).withColumn(MONTH, F.month(MONTH).cast("int")).select(*STATS_COLUMNS)


def feed_station_places(descriptors: DataFrame, municipalities: DataFrame, departments: DataFrame, zones: DataFrame) -> DataFrame:
    """Per station code, the catalogue municipality its feed place names match, ignoring case.

    NULL when no municipality, or more than one, matches.
    """
    places = descriptors.where(F.col("codigoestacion").isNotNull()).select(
        "codigoestacion",
        F.lower("municipio").alias("_m"),
        F.lower("departamento").alias("_d"),
        F.lower("zonahidrografica").alias("_z"),
    ).distinct()
    catalogue = (
        municipalities.join(F.broadcast(departments.select(F.col("id").alias("departamento_id"), F.col("nombre").alias("_dn"))), "departamento_id")
        .join(F.broadcast(zones.select(F.col("id").alias("zona_id"), F.col("nombre").alias("_zn"))), "zona_id")
        .select(F.col("id").alias("_mid"), F.lower("nombre").alias("_m"), F.lower("_dn").alias("_d"), F.lower("_zn").alias("_z"))
    )
    matched = places.join(F.broadcast(catalogue), ["_m", "_d", "_z"], "left")
    per_code = matched.groupBy("codigoestacion").agg(F.count_distinct("_mid").alias("_n"), F.min("_mid").alias("_mid"))
    return per_code.select("codigoestacion", F.when(F.col("_n") == 1, F.col("_mid")).cast("int").alias("municipio_id"))


def upsert_stations(catalogue: DataFrame, feed_stations: DataFrame, places: DataFrame) -> DataFrame:
    """Catalogue rows unchanged plus the feed's new station codes, flagged ``nuevo``."""
    new = (
        feed_stations.drop("municipio_id")
        .join(catalogue.select("id"), "id", "left_anti")
        .join(places.withColumnRenamed("codigoestacion", "id"), "id", "left")
        .select("id", "nombre", "municipio_id", "latitud", "longitud", F.lit(True).alias("nuevo"))
    )
    kept = catalogue.select("id", "nombre", "municipio_id", "latitud", "longitud", F.lit(False).alias("nuevo"))
    return kept.unionByName(new)


def upsert_station_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's stations into the folder's station catalogue and store the result."""
    ensure_checkpoint_dir(spark)
    t = StationTables(spark, tables_dir)
    d = cleaning.feed_descriptors(t.datos_provisionales).checkpoint()
    repaired = cleaning.apply_station_repairs(d, DEFAULT_STATION_REPAIRS)
    feed_stations = cleaning.extract_stations(repaired, _place_ids(d)).stations
    places = feed_station_places(repaired, t.municipios, t.departamentos, t.zonas)
    merged = upsert_stations(t.estaciones, feed_stations, places)
    store = _store(spark, "upsert_station_catalogue", tables_dir)
    version = store.commit({"estaciones": merged})
    return store.read("estaciones", schemas.STATION_CATALOGUE_ENTRY, version=version)


def export_dimension_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station catalogue as ';'-separated UTF-8 text and read it back."""
    t = StationTables(spark, tables_dir)
    store = _store(spark, "export_dimension_csv", tables_dir)
    version = store.commit_with({"estaciones": lambda path: export_csv(t.estaciones, path, sep=";")})
    return read_dimension_csv(spark, store.path("estaciones", version), schemas.ESTACIONES, sep=";")


SNAPSHOT_COLUMNS = ["observacion_id", "estacion_id", "tipo_outlier", "valor", "z_score"]


def materialize_outlier_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the outlier result as a snapshot table and read five of its columns back."""
    t = StationTables(spark, tables_dir)
    store = _store(spark, "outlier_snapshot", tables_dir)
    version = store.commit({"outliers": detect_outliers(t.observaciones, t.estaciones, t.sensores)})
    return store.read("outliers", version=version).select(*SNAPSHOT_COLUMNS)


# Reference SQL (DuckDB) for the write jobs.

MERGE_FEED_INTO_FACTS_SQL = f"""
WITH new AS (
  SELECT * FROM ({cleaning.LOAD_FACTS_SQL}) f
  WHERE NOT EXISTS (SELECT 1 FROM observaciones o WHERE o.estacion_id = f.estacion_id AND o.sensor_id = f.sensor_id
                    AND o.valor = f.valor AND o.unidad_medida = f.unidad_medida AND o.fecha = f.fecha))
SELECT id, estacion_id, sensor_id, valor, unidad_medida, fecha FROM observaciones
UNION ALL
SELECT (SELECT max(id) FROM observaciones) + row_number() OVER (ORDER BY fecha, estacion_id, sensor_id, valor, unidad_medida),
       estacion_id, sensor_id, valor, unidad_medida, fecha
FROM new
"""

UPSERT_STATION_CATALOGUE_SQL = f"""
WITH fs AS ({cleaning.EXTRACT_STATIONS_SQL}),
places AS (
  SELECT DISTINCT codigoestacion, lower(municipio) AS m, lower(departamento) AS d, lower(zonahidrografica) AS z
  FROM datos_provisionales WHERE codigoestacion IS NOT NULL),
cat AS (
  SELECT mu.id, lower(mu.nombre) AS m, lower(de.nombre) AS d, lower(zo.nombre) AS z
  FROM municipios mu JOIN departamentos de ON mu.departamento_id = de.id JOIN zonas zo ON mu.zona_id = zo.id),
pm AS (
  SELECT p.codigoestacion, CASE WHEN count(DISTINCT c.id) = 1 THEN min(c.id) END AS municipio_id
  FROM places p LEFT JOIN cat c ON p.m = c.m AND p.d = c.d AND p.z = c.z GROUP BY p.codigoestacion)
SELECT id, nombre, municipio_id, latitud, longitud, false AS nuevo FROM estaciones
UNION ALL
SELECT fs.id, fs.nombre, CAST(pm.municipio_id AS INTEGER), fs.latitud, fs.longitud, true
FROM fs LEFT JOIN pm ON fs.id = pm.codigoestacion
WHERE fs.id NOT IN (SELECT id FROM estaciones)
"""

EXPORT_DIMENSION_CSV_SQL = "SELECT id, nombre, municipio_id, latitud, longitud FROM estaciones"

INCREMENTAL_STATION_MONTH_STATS_SQL = f"""
WITH observaciones AS ({MERGE_FEED_INTO_FACTS_SQL})
{STATION_MONTH_STATS_SQL}
"""

_MODEL_SQL = {
    "departamentos": cleaning.EXTRACT_DEPARTMENTS_SQL,
    "zonas": cleaning.EXTRACT_ZONES_SQL,
    "municipios": cleaning.EXTRACT_MUNICIPALITIES_SQL,
    "estaciones": cleaning.EXTRACT_STATIONS_SQL,
    "sensores": cleaning.EXTRACT_SENSORS_SQL,
    "observaciones": cleaning.LOAD_FACTS_SQL,
    "rechazadas": cleaning.QUARANTINE_FEED_ROWS_SQL,
}

NORMALIZE_FEED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tabla, count(*) AS filas FROM ({sql})" for name, sql in _MODEL_SQL.items()
)
