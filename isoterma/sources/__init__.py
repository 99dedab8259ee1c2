"""Readers, writers and the committed table store."""

from isoterma.sources.files import (
    export_csv,
    export_json_lines,
    read_dimension_csv,
    read_json_array,
    read_json_lines,
    read_raw_feed,
    register_view,
)
from isoterma.sources.monthly import MonthlyTable
from isoterma.sources.store import BatchLog, VersionedStore, shared_dir
from isoterma.sources.tables import read_table, table_path

__all__ = [
    "BatchLog",
    "MonthlyTable",
    "VersionedStore",
    "export_csv",
    "export_json_lines",
    "read_dimension_csv",
    "read_json_array",
    "read_json_lines",
    "read_raw_feed",
    "read_table",
    "register_view",
    "shared_dir",
    "table_path",
]
