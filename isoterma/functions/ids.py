"""Stable document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_id(collection: Column | str, code: Column) -> Column:
    """First 24 lower-case hex digits of SHA-256 of ``'<collection>:<code>'``.

    ``collection`` is a literal collection name or a column holding one;
    ``code`` is the source id as text.  The same row always gets the same id,
    so a migration can be rerun or split without a shared id generator.
    """
    coll = F.lit(collection) if isinstance(collection, str) else collection
    return F.substring(F.sha2(F.concat(coll, F.lit(":"), code), 256), 1, 24)
