"""Text sources and sinks: the CSV feed, dimension CSV files and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isoterma import schemas


def read_raw_feed(
    spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ",", null_value: str = ""
) -> DataFrame:
    """Load the raw feed with its all-text schema for codes and times.

    ``fmt`` is ``parquet`` (the published table, with ``fechacargue``) or
    ``csv`` (a download with a header line and no publication time).  In
    CSV, ``null_value`` is the text standing for NULL; with the default
    empty marker an empty text also reads as NULL.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.RAW_FEED).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schemas.RAW_FEED_CSV)
            .option("header", True)
            .option("sep", sep)
            .option("encoding", "UTF-8")
            .option("nullValue", null_value)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unknown feed format: {fmt}")


def read_dimension_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";", null_value: str = ""
) -> DataFrame:
    """Read a ``sep``-separated UTF-8 dimension file with a header, never inferring types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_csv(df: DataFrame, path: str, sep: str = ";", null_value: str = "") -> None:
    """Write ``sep``-separated UTF-8 text files with a header line.

    Blanks around values are kept and doubles are written in full, so a read
    with the same schema and ``null_value`` returns the same rows.  Give a
    ``null_value`` other than the empty text when the data holds both NULL
    and empty text: CSV has no other way to tell them apart.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_value)
        .csv(path)
    )


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON document per line (splittable, unlike a JSON array)."""
    df.write.mode("errorifexists").option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines documents with an explicit schema."""
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one pretty-printed JSON array of documents."""
    return spark.read.schema(schema).option("multiLine", True).option("encoding", "UTF-8").json(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name``; replaces an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df
