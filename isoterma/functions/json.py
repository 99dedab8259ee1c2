"""JSON document helpers over Spark's ``VARIANT`` type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like reading time: date, 'T' or one blank, time, optional 'Z'.
DOCUMENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def field(doc: Column, name: str) -> Column:
    """A top-level field as a ``VARIANT``; NULL when absent, variant null for JSON null."""
    return F.try_variant_get(doc, f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value.

    One of null, boolean, integer, decimal, string, array, object; NULL when
    the field is absent.  A JSON integer that fits 64 bits is ``BIGINT`` in a
    variant and a longer one ``DECIMAL(p,0)`` with at least 19 digits; a
    number written with a point keeps ``DECIMAL`` even when its fraction is
    zero (``4.0`` becomes ``DECIMAL(1,0)``), so it stays a decimal.
    """
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), "null")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(kind.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "decimal")
        .when(kind == "STRING", "string")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise(F.lower(kind))
    )


def as_string(value: Column) -> Column:
    """The JSON string exactly, or NULL for any other type."""
    return F.when(json_type(value) == "string", F.try_variant_get(value, "$", "string"))


def as_integer(value: Column) -> Column:
    """The JSON integer as BIGINT, or NULL for any other type."""
    return F.when(json_type(value) == "integer", F.try_variant_get(value, "$", "bigint"))


def as_number(value: Column) -> Column:
    """A JSON number (integer or decimal) as DOUBLE, or NULL for any other type."""
    return F.when(json_type(value).isin("integer", "decimal"), F.try_variant_get(value, "$", "double"))


def document_time_text(text: Column) -> Column:
    """A reading time text read as a UTC instant, or NULL.

    Accepts ``YYYY-MM-DD``, then ``T`` or one blank, then ``HH:MM:SS`` and an
    optional ``Z``; the date and time must exist.
    """
    iso = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("+00:00"))
    return F.when(text.rlike(DOCUMENT_TIME_PATTERN), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def as_document_time(value: Column) -> Column:
    """A JSON string holding a reading time (see ``document_time_text``) as an instant, or NULL."""
    return document_time_text(as_string(value))
