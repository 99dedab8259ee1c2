"""Document jobs: parse raw reading documents and migrate the model to collections.

Jobs that write keep their output in a committed store under the session's
shared checkpoint folder; each run commits a new version, which replaces the
previous one for every reader.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.functions.time import instant_to_utc_wall_clock, month_start
from isoterma.operators import documents
from isoterma.operators.validation import ModelTables, ModelViolation
from isoterma.plans import load_jobs
from isoterma.plans.tables import StationTables, timeseries_collection
from isoterma.sources.files import export_json_lines, read_json_lines
from isoterma.sources.monthly import MONTH, MonthlyTable
from isoterma.sources.store import VersionedStore, files_state, shared_dir, source_key
from isoterma.sources.tables import table_path

VALID_FIELDS = ["codigo", "estacion_codigo", "sensor_codigo", "valor", "unidad_medida", "fecha"]


def _store(spark: SparkSession, job: str, tables_dir: str) -> VersionedStore:
    return VersionedStore(spark, shared_dir(spark, job, source_key(tables_dir)))


def read_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of the raw reading documents."""
    return documents.read_json_documents(StationTables(spark, tables_dir).mediciones_json)


def validate_reading_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every raw document; store valid documents and a quarantine of the rest.

    Documents are parsed and judged once into a verdict table; the valid
    collection and the quarantine are then cut from that written table, so
    all three agree row for row.
    """
    docs = StationTables(spark, tables_dir).mediciones_json
    judged = documents.judge_documents(docs)

    def sibling(path: str, name: str) -> str:
        return f"{path.rsplit('/', 1)[0]}/{name}"

    def write_valid(path: str) -> None:
        stored = spark.read.parquet(sibling(path, "veredictos"))
        stored.where("valido").select("doc_id", *VALID_FIELDS).write.mode("errorifexists").parquet(path)

    def write_rejected(path: str) -> None:
        stored = spark.read.parquet(sibling(path, "veredictos"))
        stored.where(~F.col("valido")).select("doc_id", "archivo", "recibido", "documento", "reglas").write.mode(
            "errorifexists"
        ).parquet(path)

    store = _store(spark, "validate_reading_documents", tables_dir)
    version = store.commit_with(
        {
            "veredictos": lambda path: judged.write.mode("errorifexists").parquet(path),
            "mediciones": write_valid,
            "cuarentena": write_rejected,
        }
    )
    return store.read("veredictos", version=version).select("doc_id", "valido", "reglas")


def assign_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids of every dimension row."""
    t = StationTables(spark, tables_dir)
    return documents.assign_document_ids({name: getattr(t, name) for name in documents.DIMENSION_COLLECTIONS})


def migrate_municipality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality documents with department and zone references."""
    t = StationTables(spark, tables_dir)
    return documents.migrate_municipalities(t.municipios, t.departamentos, t.zonas)


def migrate_station_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station documents with their municipality reference."""
    t = StationTables(spark, tables_dir)
    return documents.migrate_stations(t.estaciones, t.municipios)


def migrate_model(model: ModelTables) -> dict[str, DataFrame]:
    """The six document collections of a relational model."""
    return {
        "departamentos": documents.migrate_departments(model.departamentos),
        "zonas": documents.migrate_zones(model.zonas),
        "municipios": documents.migrate_municipalities(model.municipios, model.departamentos, model.zonas),
        "estaciones": documents.migrate_stations(model.estaciones, model.municipios),
        "sensores": documents.migrate_sensors(model.sensores),
        "mediciones": documents.migrate_readings(model.observaciones, model.estaciones, model.sensores),
    }


# Shortest texts and inclusive bounds of the collections' fields.
FIELD_MIN_LENGTHS = {"nombre": 3, "unidad_medida": 2}
FIELD_RANGES = {"latitud": (-90.0, 90.0), "longitud": (-180.0, 180.0), "valor": (-50.0, 100.0)}


def collection_violations(collections: dict[str, DataFrame]) -> DataFrame:
    """Each document field that breaks a rule of its collection.

    Every field is required, a reference to a missing parent is null, names and
    units have a least length, and numbers stay within their bounds.
    """

    def broken(name: str) -> Column:
        rule = F.when(F.col(name).isNull(), "requerido")
        if name in FIELD_MIN_LENGTHS:
            rule = rule.when(F.char_length(name) < FIELD_MIN_LENGTHS[name], "longitud")
        if name in FIELD_RANGES:
            rule = rule.when(~F.col(name).between(*FIELD_RANGES[name]), "rango")
        return F.when(rule.isNotNull(), F.struct(F.lit(name).alias("campo"), rule.alias("regla")))

    frames = []
    for name, df in collections.items():
        found = F.explode(F.array_compact(F.array(*[broken(c) for c in df.columns if c != "_id"])))
        frames.append(df.select(F.lit(name).alias("coleccion"), "_id", found.alias("v")).select("coleccion", "_id", "v.campo", "v.regla"))
    return reduce(DataFrame.unionByName, frames)


def _model(spark: SparkSession, tables_dir: str) -> ModelTables:
    t = StationTables(spark, tables_dir)
    return ModelTables(t.departamentos, t.zonas, t.municipios, t.estaciones, t.sensores, t.observaciones)


def validate_document_collections(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every field of the migrated collections that breaks a rule; with ``strict``, any of them raises."""
    found = collection_violations(migrate_model(_model(spark, tables_dir)))
    if strict:
        first = found.first()
        if first is not None:
            raise ModelViolation(f"{found.count()} document fields break a rule, among them {first.coleccion}.{first.campo} of {first._id}: {first.regla}")
    return found


MODEL_TABLES = ["departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones"]


class DocumentCollections:
    """The stored collections of one table folder; readings are kept by month in UTC.

    A commit names the version of the readings that belongs to it, so readers
    see all six collections change together.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.store = _store(spark, "document_collections", tables_dir)
        self.readings = MonthlyTable(spark, f"{self.store.root}/mediciones", schemas.MEDICIONES)

    def current(self) -> Row | None:
        return self.store.read("estado").first() if self.store.has() else None

    def read_readings(self) -> DataFrame:
        return self.readings.read(version=self.current()["mediciones"]).select(*schemas.MEDICIONES.fieldNames())

    def write(self, model: ModelTables, state: str) -> None:
        """Migrate a model and commit all its collections with the violations found in the written files.

        Only months whose readings have changed are written.
        """
        collections = migrate_model(model)
        month = month_start(instant_to_utc_wall_clock("fecha"))
        self.readings.update(collections.pop("mediciones").withColumn(MONTH, month), ["estacion_id", "fecha"])
        version = self.readings.latest()["version"]

        def write_violations(path: str) -> None:
            written = {name: self.spark.read.parquet(f"{path.rsplit('/', 1)[0]}/{name}") for name in collections}
            written["mediciones"] = self.readings.read(version=version).drop(MONTH)
            collection_violations(written).write.mode("errorifexists").parquet(path)

        writers = {name: (lambda path, df=df: df.write.mode("errorifexists").parquet(path)) for name, df in collections.items()}
        done = self.spark.createDataFrame([(state, version)], "estado string, mediciones string")
        writers |= {"violaciones": write_violations, "estado": lambda path: done.write.mode("errorifexists").parquet(path)}
        self.store.commit_with(writers)


def migrate_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole migration into six collections, the readings laid out by month.

    Violations are stored beside the collections. While the tables' files stay as
    they are, running again writes nothing.
    """
    collections = DocumentCollections(spark, tables_dir)
    state = files_state(spark, *[table_path(tables_dir, name) for name in MODEL_TABLES])
    current = collections.current()
    if current is None or current["estado"] != state:
        collections.write(_model(spark, tables_dir), state)
    return collections.read_readings()


def refresh_document_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the migrated collections up to date with the feed: its new readings and its new stations.

    Readings are merged as in ``merge_feed_into_facts`` and stations as in
    ``upsert_station_catalogue``. A reading whose station was in no catalogue
    gets its reference once the feed has brought the station in.
    """
    collections = DocumentCollections(spark, tables_dir)
    if collections.current() is None:
        migrate_to_documents(spark, tables_dir)
    state = files_state(spark, *[table_path(tables_dir, name) for name in [*MODEL_TABLES, "datos_provisionales"]])
    if collections.current()["estado"] != state:
        facts = load_jobs.merge_feed_into_facts(spark, tables_dir)
        stations = load_jobs.upsert_station_catalogue(spark, tables_dir).select(*schemas.ESTACIONES.fieldNames())
        collections.write(replace(_model(spark, tables_dir), observaciones=facts, estaciones=stations), state)
    return collections.read_readings()


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table as JSON Lines import documents and read them back."""
    t = StationTables(spark, tables_dir)
    shaped = documents.to_export_shape(t.observaciones)
    store = _store(spark, "export_documents", tables_dir)
    version = store.commit_with({"mediciones": lambda path: export_json_lines(shaped, path)})
    return read_json_lines(spark, store.path("mediciones", version), schemas.EXPORTED_READING)


def write_timeseries_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all readings by month, ordered by station and time, and read them back.

    Only months that have changed since the last run are written.
    """
    readings = timeseries_collection(spark, tables_dir)
    state = files_state(spark, table_path(tables_dir, "observaciones"))
    latest = readings.latest()
    if latest is None or latest["covers"] != state:
        obs = StationTables(spark, tables_dir).observaciones
        readings.update(obs.withColumn(MONTH, month_start("fecha")), ["estacion_id", "fecha"], covers=state)
    return readings.read()


def reconcile_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per station and month before and after the migration."""
    t = StationTables(spark, tables_dir)
    migrated = migrate_to_documents(spark, tables_dir)
    return documents.reconcile_migration(t.observaciones, migrated)


# Reference SQL (DuckDB): the migration of the tables as the feed leaves them.

REFRESH_DOCUMENT_COLLECTIONS_SQL = f"""
WITH observaciones AS ({load_jobs.MERGE_FEED_INTO_FACTS_SQL}),
estaciones AS (SELECT id, nombre, municipio_id, latitud, longitud FROM ({load_jobs.UPSERT_STATION_CATALOGUE_SQL}))
SELECT * FROM ({documents.MIGRATE_TO_DOCUMENTS_SQL})
"""
