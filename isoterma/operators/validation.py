"""Key, type, length and range rules, reported as rows.

Parquet tables accept NULL in a required column and know no keys, so each
rule of the station model becomes a job that returns the rows breaking it;
a caller that wants the database behaviour passes ``strict=True`` and gets
an error before anything is written.

Keys, references and lengths are all judged on the distinct values of some
columns with their counts. One scan of a table counts the values for all its
rules, and references meet their parents only after that.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoterma.functions.json import document_time_text, field, json_type
from isoterma.schemas import RAW_FEED_SOURCE_COLUMNS

# Column limits of the relational model, in characters.
MODEL_MAX_LENGTHS = {
    "estaciones": {"id": 10, "nombre": 100},
    "observaciones": {"estacion_id": 10, "sensor_id": 4, "unidad_medida": 4},
    "sensores": {"id": 4, "nombre": 100},
    "municipios": {"nombre": 100},
    "zonas": {"nombre": 100},
    "departamentos": {"nombre": 100},
}

# The same limits on the raw feed's columns.
FEED_MAX_LENGTHS = {
    "codigoestacion": 10,
    "codigosensor": 4,
    "unidadmedida": 4,
    "nombreestacion": 100,
    "departamento": 100,
    "municipio": 100,
    "zonahidrografica": 100,
    "descripcionsensor": 100,
}

# Unique keys of the relational model besides the primary keys.
MODEL_UNIQUE_KEYS = [
    ("departamentos", ["nombre"]),
    ("zonas", ["nombre"]),
    ("sensores", ["nombre"]),
    ("municipios", ["nombre", "departamento_id"]),
    ("estaciones", ["latitud", "longitud"]),
]

# Foreign keys: (child table, child column, parent table); the parent column is ``id``.
MODEL_FOREIGN_KEYS = [
    ("municipios", "departamento_id", "departamentos"),
    ("municipios", "zona_id", "zonas"),
    ("estaciones", "municipio_id", "municipios"),
    ("observaciones", "estacion_id", "estaciones"),
    ("observaciones", "sensor_id", "sensores"),
]

# Shortest text the document validators accept.
MODEL_MIN_LENGTHS = [
    ("estaciones", "nombre", 3),
    ("municipios", "nombre", 3),
    ("zonas", "nombre", 3),
    ("departamentos", "nombre", 3),
    ("sensores", "nombre", 3),
    ("observaciones", "unidad_medida", 2),
]

# Inclusive numeric bounds: (table, id column, column, low, high).
MODEL_VALUE_RANGES = [
    ("observaciones", "id", "valor", -50.0, 100.0),
    ("estaciones", "id", "latitud", -90.0, 90.0),
    ("estaciones", "id", "longitud", -180.0, 180.0),
]

# Fields every reading document must carry, with the JSON type each must hold.
READING_FIELDS = ["codigo", "estacion_codigo", "sensor_codigo", "valor", "unidad_medida", "fecha"]

VIOLATION_COLUMNS = ["tabla", "regla", "columnas", "valor", "filas"]


class ModelViolation(ValueError):
    """Raised in strict mode when a model table breaks a rule."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[_as_text(F.col(c)) for c in cols])


def feed_null_counts(raw: DataFrame) -> DataFrame:
    """Null count of each source column of the feed, in one pass, zeros included."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_FEED_SOURCE_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in RAW_FEED_SOURCE_COLUMNS)
    return counts.selectExpr(f"stack({len(RAW_FEED_SOURCE_COLUMNS)}, {pairs}) AS (columna, nulos)")


def feed_over_length(raw: DataFrame, limits: dict[str, int] = FEED_MAX_LENGTHS) -> DataFrame:
    """Distinct feed values longer than their column's limit, with length and row count, in one pass."""
    too_long = [F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor"))) for c, n in limits.items()]
    found = raw.select(F.explode(F.array_compact(F.array(*too_long))).alias("v"))
    counted = found.groupBy("v.columna", "v.valor").agg(F.count(F.lit(1)).alias("filas"))
    return counted.select("columna", "valor", F.char_length("valor").cast("int").alias("longitud"), "filas")


def not_null_violations(table: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` holding nulls, with their count."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    stacked = counts.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (columnas, filas)")
    return stacked.where(F.col("filas") > 0).select(
        F.lit(table).alias("tabla"),
        F.lit("not_null").alias("regla"),
        "columnas",
        F.lit(None).cast("string").alias("valor"),
        "filas",
    )


@dataclass(frozen=True)
class Rule:
    """A rule that the distinct values of some columns show: their counts, lengths or parents."""

    table: str
    name: str
    columns: tuple[str, ...]
    limit: int | None = None
    parent: str | None = None

    def broken(self) -> Column:
        """Whether a value that stands in ``filas`` rows breaks the rule; a foreign key still has to miss its parent."""
        present = reduce(Column.__and__, [F.col(c).isNotNull() for c in self.columns])
        if self.name == "primary_key":
            return ~present | (F.col("filas") > 1)
        if self.name == "unique":
            return present & (F.col("filas") > 1)
        return F.char_length(self.columns[0]) > self.limit if self.name == "max_length" else present


MODEL_RULES = [
    *[Rule(table, "primary_key", ("id",)) for table in ("departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones")],
    *[Rule(table, "unique", tuple(columns)) for table, columns in MODEL_UNIQUE_KEYS],
    *[Rule(table, "foreign_key", (column,), parent=parent) for table, column, parent in MODEL_FOREIGN_KEYS],
    *[Rule(table, "max_length", (column,), limit=n) for table, limits in MODEL_MAX_LENGTHS.items() for column, n in limits.items()],
]


def table_violations(tables: dict[str, DataFrame], table: str, rules: list[Rule]) -> DataFrame:
    """Each value that breaks a rule of one table, with its number of rows; the table is scanned once.

    Grouping sets count the values of all rules' columns together. Counts are
    first added up where the rows are, so only a key of many values moves much.
    """
    sets = sorted({rule.columns for rule in rules})
    columns = sorted({c for s in sets for c in s})
    counted = tables[table].groupingSets([list(s) for s in sets], *columns).agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("filas"))

    def found(rule: Rule) -> Column:
        absent = int("".join("0" if c in rule.columns else "1" for c in columns), 2)
        text = _key_text(list(rule.columns)) if len(rule.columns) > 1 else _as_text(F.col(rule.columns[0]))
        names = {"tabla": rule.table, "regla": rule.name, "columnas": ",".join(rule.columns)}
        row = F.struct(*[F.lit(v).alias(k) for k, v in names.items()], text.alias("valor"), F.lit(rule.parent).cast("string").alias("padre"))
        return F.when((F.col("_set") == absent) & rule.broken(), row)

    report = counted.select(F.explode(F.array_compact(F.array(*map(found, rules)))).alias("v"), "filas").select("v.*", "filas")
    parents = sorted({r.parent for r in rules if r.parent})
    if parents:
        ids = _union([tables[p].select(F.lit(p).alias("padre"), _as_text(F.col("id")).alias("valor")) for p in parents])
        report = report.join(ids, ["padre", "valor"], "left_anti")
    return report.select(*VIOLATION_COLUMNS)


def rule_violations(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Each value that breaks one of the rules, over all their tables."""
    named = dict.fromkeys(rule.table for rule in rules)
    return _union([table_violations(tables, t, [r for r in rules if r.table == t]) for t in named])


@dataclass(frozen=True)
class ModelTables:
    """The six tables of the relational station model."""

    departamentos: DataFrame
    zonas: DataFrame
    municipios: DataFrame
    estaciones: DataFrame
    sensores: DataFrame
    observaciones: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "departamentos": self.departamentos,
            "zonas": self.zonas,
            "municipios": self.municipios,
            "estaciones": self.estaciones,
            "sensores": self.sensores,
            "observaciones": self.observaciones,
        }


def validate_relational_model(model: ModelTables, strict: bool = False, rules: tuple[str, ...] | None = None) -> DataFrame:
    """Every not-null, length, primary-key, unique and foreign-key violation of the model.

    ``rules`` limits the report to some rule names.  With ``strict`` the
    report is computed at once and a ``ModelViolation`` is raised when it has
    any row, so a caller can refuse to write a broken model.
    """
    tables = model.by_name()
    chosen = [r for r in MODEL_RULES if rules is None or r.name in rules]
    parts = [rule_violations(tables, chosen)] if chosen else []
    if rules is None or "not_null" in rules:
        parts += [not_null_violations(name, df) for name, df in tables.items()]
    report = _union(parts)
    if strict:
        found = report.limit(20).collect()
        if found:
            listed = "; ".join(f"{r.tabla}.{r.columnas} {r.regla} {r.valor!r} x{r.filas}" for r in found)
            raise ModelViolation(f"station model breaks its rules in {report.count()} ways, among them: {listed}")
    return report


def check_primary_keys(model: ModelTables) -> DataFrame:
    return validate_relational_model(model, rules=("primary_key",)).select("tabla", "valor", "filas")


def check_unique_keys(model: ModelTables) -> DataFrame:
    return validate_relational_model(model, rules=("unique",)).select("tabla", "columnas", "valor", "filas")


def check_foreign_keys(model: ModelTables) -> DataFrame:
    report = validate_relational_model(model, rules=("foreign_key",))
    return report.select(F.concat_ws(".", "tabla", "columnas").alias("referencia"), "valor", "filas")


def check_min_length(model: ModelTables) -> DataFrame:
    """Distinct too-short names and units, with their row counts."""
    tables = model.by_name()
    frames = [
        tables[t]
        .where(F.char_length(c) < n)
        .groupBy(F.col(c).alias("valor"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit(t).alias("tabla"), F.lit(c).alias("campo"), "valor", "filas")
        for t, c, n in MODEL_MIN_LENGTHS
    ]
    return _union(frames)


def check_value_ranges(model: ModelTables) -> DataFrame:
    """Readings and station positions outside their inclusive bounds, one row per broken bound."""
    tables = model.by_name()
    frames = [
        tables[t]
        .where(~F.col(c).between(lo, hi))
        .select(F.lit(t).alias("tabla"), _as_text(F.col(key)).alias("id"), F.lit(c).alias("campo"), F.col(c).alias("valor"))
        for t, key, c, lo, hi in MODEL_VALUE_RANGES
    ]
    return _union(frames)


# Raw reading documents.


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Raw documents with their JSON parsed once into a ``VARIANT`` column ``_doc``.

    Text that is not JSON gives a NULL document, which then lacks every field.
    Of a repeated key the last value counts; without the setting, such a
    document would not parse.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return docs.withColumn("_doc", F.try_parse_json("documento"))


def field_checks(docs: DataFrame) -> DataFrame:
    """Documents with, per required field ``f``: ``_falta_f``, ``_tipo_f`` and ``_ok_f``.

    The work is staged in projections so that each field is extracted from
    the parsed document once and its JSON type derived once; the rules then
    read plain columns.
    """
    parsed = parsed_documents(docs)
    doc = F.col("_doc")
    values = parsed.withColumns({f"_v_{f}": field(doc, f) for f in READING_FIELDS})
    typed = values.withColumns({f"_tipo_{f}": json_type(F.col(f"_v_{f}")) for f in READING_FIELDS})
    fecha_text = F.when(F.col("_tipo_fecha") == "string", F.try_variant_get(F.col("_v_fecha"), "$", "string"))
    checks = {}
    for f in READING_FIELDS:
        tipo = F.col(f"_tipo_{f}")
        if f == "codigo":
            ok = tipo == "integer"
        elif f == "valor":
            ok = tipo.isin("integer", "decimal")
        elif f == "fecha":
            ok = document_time_text(fecha_text).isNotNull()
        else:
            ok = tipo == "string"
        checks[f"_falta_{f}"] = F.col(f"_v_{f}").isNull()
        checks[f"_ok_{f}"] = F.coalesce(ok, F.lit(False))
    return typed.withColumns(checks)


def _per_field(checked: DataFrame, wanted) -> DataFrame:
    """One row per document and required field for which ``wanted(falta, ok)`` holds."""
    items = F.array(
        *[
            F.when(wanted(F.col(f"_falta_{f}"), F.col(f"_ok_{f}")), F.struct(F.lit(f).alias("campo"), F.col(f"_tipo_{f}").alias("tipo")))
            for f in READING_FIELDS
        ]
    )
    return checked.select("doc_id", F.explode(F.array_compact(items)).alias("f"))


def check_required_fields(docs: DataFrame) -> DataFrame:
    """(doc_id, field) for every required field absent from a document."""
    found = _per_field(field_checks(docs), lambda falta, ok: falta)
    return found.select("doc_id", F.col("f.campo").alias("campo"))


def check_field_types(docs: DataFrame) -> DataFrame:
    """(doc_id, field, JSON type found) for every present field of the wrong type."""
    found = _per_field(field_checks(docs), lambda falta, ok: ~falta & ~ok)
    return found.select("doc_id", F.col("f.campo").alias("campo"), F.col("f.tipo").alias("tipo"))


def document_rules(checked: DataFrame) -> Column:
    """Sorted array of the readings-collection rules a document of ``field_checks`` breaks."""
    by_field = [
        F.when(F.col(f"_falta_{f}"), F.lit(f"requerido:{f}")).when(~F.col(f"_ok_{f}"), F.lit(f"tipo:{f}"))
        for f in READING_FIELDS
    ]
    unit = F.when(F.col("_tipo_unidad_medida") == "string", F.try_variant_get(F.col("_v_unidad_medida"), "$", "string"))
    value = F.when(F.col("_tipo_valor").isin("integer", "decimal"), F.try_variant_get(F.col("_v_valor"), "$", "double"))
    extra = [
        F.when(F.char_length(unit) < 2, F.lit("longitud:unidad_medida")),
        F.when(~value.between(-50.0, 100.0), F.lit("rango:valor")),
    ]
    return F.array_sort(F.array_compact(F.array(*by_field, *extra)))


def validate_reading_documents(docs: DataFrame) -> DataFrame:
    """Each document with the rules it breaks and whether it is valid."""
    checked = field_checks(docs)
    judged = checked.withColumn("reglas", document_rules(checked))
    return judged.select("doc_id", (F.size("reglas") == 0).alias("valido"), "reglas")


# Reference SQL (DuckDB) over the table views.

CHECK_NOT_NULL_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_FEED_SOURCE_COLUMNS
) + " FROM datos_provisionales) ON COLUMNS(*) INTO NAME columna VALUE nulos"

CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, {c} AS valor, CAST(length({c}) AS INTEGER) AS longitud, count(*) AS filas "
    f"FROM datos_provisionales WHERE length({c}) > {n} GROUP BY {c}"
    for c, n in FEED_MAX_LENGTHS.items()
)

_MODEL_TABLE_NAMES = ["departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones"]

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, CAST(id AS VARCHAR) AS valor, count(*) AS filas FROM {t} "
    f"GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    for t in _MODEL_TABLE_NAMES
)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, '{','.join(cols)}' AS columnas, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS valor, count(*) AS filas "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in MODEL_UNIQUE_KEYS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS referencia, CAST(c.{col} AS VARCHAR) AS valor, count(*) AS filas "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) "
    f"GROUP BY c.{col}"
    for child, col, parent in MODEL_FOREIGN_KEYS
)

CHECK_MIN_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, '{c}' AS campo, {c} AS valor, count(*) AS filas FROM {t} "
    f"WHERE length({c}) < {n} GROUP BY {c}"
    for t, c, n in MODEL_MIN_LENGTHS
)

CHECK_VALUE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabla, CAST({key} AS VARCHAR) AS id, '{c}' AS campo, {c} AS valor FROM {t} "
    f"WHERE NOT ({c} BETWEEN {lo} AND {hi})"
    for t, key, c, lo, hi in MODEL_VALUE_RANGES
)

VALIDATE_RELATIONAL_MODEL_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT tabla, 'not_null' AS regla, columnas, NULL::VARCHAR AS valor, filas FROM "
        f"(UNPIVOT (SELECT '{t}' AS tabla, COLUMNS(*) FROM (SELECT count(*) FILTER (WHERE COLUMNS(*) IS NULL) FROM {t})) "
        f"ON COLUMNS(* EXCLUDE (tabla)) INTO NAME columnas VALUE filas) WHERE filas > 0"
        for t in _MODEL_TABLE_NAMES
    ]
    + [
        f"SELECT '{t}' AS tabla, 'max_length' AS regla, '{c}' AS columnas, {c} AS valor, count(*) AS filas "
        f"FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
        for t, lim in MODEL_MAX_LENGTHS.items()
        for c, n in lim.items()
    ]
    + [
        f"SELECT '{t}' AS tabla, 'primary_key' AS regla, 'id' AS columnas, CAST(id AS VARCHAR) AS valor, count(*) AS filas "
        f"FROM {t} GROUP BY id HAVING count(*) > 1 OR id IS NULL"
        for t in _MODEL_TABLE_NAMES
    ]
    + [
        f"SELECT '{t}' AS tabla, 'unique' AS regla, '{','.join(cols)}' AS columnas, "
        f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS valor, count(*) AS filas "
        f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        for t, cols in MODEL_UNIQUE_KEYS
    ]
    + [
        f"SELECT '{child}' AS tabla, 'foreign_key' AS regla, '{col}' AS columnas, CAST(c.{col} AS VARCHAR) AS valor, "
        f"count(*) AS filas FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) GROUP BY c.{col}"
        for child, col, parent in MODEL_FOREIGN_KEYS
    ]
)
