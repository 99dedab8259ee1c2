"""Committed table store on a shared folder.

Jobs that must replace their output as one unit, or append exactly once from a
stream, write new data into a fresh folder and then record a commit.  Nothing
already written is ever deleted or overwritten: readers see only committed
folders, so a job that stops half-way leaves no visible trace, and a rerun
simply commits again.  Old versions stay in place until an operator prunes
them.

The store lives under ``spark.checkpoint.dir`` (a folder every executor can
reach) unless the caller names another shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
import time
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Partition column naming the micro-batch attempt that wrote a row.
BATCH_COLUMN = "_lote"

_COMMIT_SCHEMA = StructType(
    [
        StructField("version", StringType(), False),
        StructField("tables", StringType(), False),
        StructField("committed_at", LongType(), False),
    ]
)

_BATCH_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("path", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("max_id", LongType(), True),
        StructField("committed_at", LongType(), False),
    ]
)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` if not yet done."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return checkpoint_dir(spark)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "isoterma", *parts])


def source_key(path: str) -> str:
    """Short stable key naming the store of one input folder."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def new_version() -> str:
    """A name that sorts after those given before."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds a path, and the path."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()), found


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The records of a commit log; None before the first commit."""
    files, found = hadoop_path(spark, path)
    return spark.read.schema(schema).json(path) if files.exists(found) else None


def files_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or written anew.

    It comes from the files' names, sizes and times; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    hashed = F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))
    state = files.agg(F.count(F.lit(1)).alias("n"), hashed.alias("x")).first()
    return f"{state['n']}_{state['x'] or 0}"


class VersionedStore:
    """A set of tables replaced together.

    ``commit`` writes every table under ``<root>/v=<version>/<name>`` and only
    then appends one commit record; ``read`` returns the tables of the latest
    commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self) -> str | None:
        log = read_log(self.spark, self._log, _COMMIT_SCHEMA)
        return None if log is None else log.agg(F.max("version").alias("v")).first()["v"]

    def path(self, name: str, version: str | None = None) -> str:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        return f"{self.root}/v={version}/{name}"

    def read(self, name: str, schema: StructType | None = None, version: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name, version))

    def has(self) -> bool:
        return self.current_version() is not None

    def commit(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> str:
        """Write all ``tables`` as Parquet into a new version, then commit it."""
        partition_by = partition_by or {}

        def parquet_writer(name: str, df: DataFrame):
            def write(path: str) -> None:
                writer = df.write.mode("errorifexists")
                if name in partition_by:
                    writer = writer.partitionBy(*partition_by[name])
                writer.parquet(path)

            return write

        return self.commit_with({name: parquet_writer(name, df) for name, df in tables.items()})

    def commit_with(self, writers: dict[str, Callable[[str], None]]) -> str:
        """Call each writer in turn with its folder in a new version, then commit the version."""
        version = new_version()
        for name, write in writers.items():
            write(f"{self.root}/v={version}/{name}")
        record = self.spark.createDataFrame(
            [(version, ",".join(sorted(writers)), time.time_ns())], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(self._log)
        return version


class BatchLog:
    """An append-only table fed by numbered micro-batches, each applied once.

    ``append`` skips a batch that is already committed, so a stream that
    replays its last batch after a restart adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/_batches"

    def commits(self) -> DataFrame | None:
        return read_log(self.spark, self._log, _BATCH_SCHEMA)

    def committed(self, batch_id: int) -> bool:
        log = self.commits()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def max_id(self) -> int:
        log = self.commits()
        if log is None:
            return 0
        row = log.agg(F.max("max_id").alias("m")).first()
        return int(row["m"] or 0)

    @property
    def _data(self) -> str:
        return f"{self.root}/data"

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(BATCH_COLUMN, StringType(), True)])

    def append(
        self, batch_id: int, df: DataFrame, id_column: str | None = None, partition_by: list[str] | None = None
    ) -> bool:
        """Write one batch, then commit it; returns False when it was already there.

        All batches share one table folder, partitioned by ``partition_by`` and
        then by a batch column unique to this attempt, so an attempt that
        stops before its commit leaves files no reader selects.
        """
        if self.committed(batch_id):
            return False
        lote = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        tagged = df.withColumn(BATCH_COLUMN, F.lit(lote))
        tagged.write.mode("append").partitionBy(*(partition_by or []), BATCH_COLUMN).parquet(self._data)
        written = self._scan([lote])
        stats = written.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.max(id_column) if id_column else F.lit(None).cast("bigint")).alias("max_id"),
        ).first()
        record = self.spark.createDataFrame(
            [(batch_id, lote, int(stats["rows"]), stats["max_id"], time.time_ns())], _BATCH_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(self._log)
        return True

    def _scan(self, lotes: list[str]) -> DataFrame:
        stored = self.spark.read.schema(self._stored_schema()).option("basePath", self._data).parquet(self._data)
        return stored.where(F.col(BATCH_COLUMN).isin(lotes)).drop(BATCH_COLUMN)

    def last_batch(self) -> int | None:
        """Number of the latest committed batch."""
        log = self.commits()
        return None if log is None else log.agg(F.max("batch_id").alias("b")).first()["b"]

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Rows of every committed batch later than ``after`` and, if given, earlier than ``before``.

        The first commit of a batch wins.
        """
        log = self.commits()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        log = log.where(F.col("batch_id") > after)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        first = log.groupBy("batch_id").agg(F.min_by(F.struct("path", "rows"), "committed_at").alias("b"))
        lotes = [r["path"] for r in first.select("b.path", "b.rows").where(F.col("rows") > 0).collect()]
        if not lotes:
            return self.spark.createDataFrame([], self.schema)
        return self._scan(lotes)
