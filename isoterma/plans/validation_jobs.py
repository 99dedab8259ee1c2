"""Validation jobs: rules of the relational model and of the reading documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isoterma.operators import validation
from isoterma.operators.validation import ModelTables
from isoterma.plans.tables import StationTables


def _model(t: StationTables) -> ModelTables:
    return ModelTables(t.departamentos, t.zonas, t.municipios, t.estaciones, t.sensores, t.observaciones)


def validate_relational_model(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every rule violation of the six model tables of the folder."""
    return validation.validate_relational_model(_model(StationTables(spark, tables_dir)), strict=strict)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of each source column of the raw feed."""
    return validation.feed_null_counts(StationTables(spark, tables_dir).datos_provisionales)


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed values longer than the model's column limits."""
    return validation.feed_over_length(StationTables(spark, tables_dir).datos_provisionales)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated ids in the six model tables."""
    return validation.check_primary_keys(_model(StationTables(spark, tables_dir)))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the model's unique keys."""
    return validation.check_unique_keys(_model(StationTables(spark, tables_dir)))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to parents that do not exist."""
    return validation.check_foreign_keys(_model(StationTables(spark, tables_dir)))


def check_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and units shorter than the document validators accept."""
    return validation.check_min_length(_model(StationTables(spark, tables_dir)))


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and station positions outside their bounds."""
    return validation.check_value_ranges(_model(StationTables(spark, tables_dir)))


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading documents lacking a required field."""
    return validation.check_required_fields(StationTables(spark, tables_dir).mediciones_json)


def check_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading documents with a field of the wrong JSON type."""
    return validation.check_field_types(StationTables(spark, tables_dir).mediciones_json)
