"""Tables stored by month, of which a commit writes only the months that changed.

A version lists, for every month, the folder that holds its rows. Committing new
rows for some months writes those and takes the others over from the version
before, so a table of many years costs no more to update than the months at hand.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from isoterma.sources.store import hadoop_path, new_version, read_log

#: First day of a row's month; it partitions the files.
MONTH = "mes"

_VERSION = "_version"
_LOG = StructType(
    [
        StructField("version", StringType(), False),
        StructField("months", MapType(StringType(), StringType()), False),
        StructField("digests", MapType(StringType(), StringType()), False),
        StructField("covers", StringType(), True),
        StructField("committed_at", LongType(), False),
    ]
)


def _partition(month: dt.date | None) -> str:
    return f"{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}"


class MonthlyTable:
    """One table under ``root``, with a schema that leaves out the month column.

    ``covers`` is a text that the caller stores with a version, such as the
    input it accounts for.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._made: set[tuple[str, str]] = set()

    def versions(self) -> DataFrame | None:
        """The record of every commit."""
        return read_log(self.spark, f"{self.root}/_versions", _LOG)

    def latest(self) -> Row | None:
        log = self.versions()
        return None if log is None else log.orderBy(F.desc("version")).first()

    def months(self) -> list[dt.date]:
        """Months that have rows, newest first."""
        latest = self.latest()
        names = [p.split("=", 1)[1] for p in latest["months"]] if latest else []
        return sorted((dt.date.fromisoformat(n) for n in names if n[:1].isdigit()), reverse=True)

    def read(self, months: Iterable[dt.date | None] | None = None, version: str | None = None) -> DataFrame:
        """Rows with their month, of the current version or a given one; only those of ``months``, if given."""
        record = self.latest() if version is None else self.versions().where(F.col("version") == version).first()
        held = record["months"] if record else {}
        wanted = held if months is None else {_partition(m) for m in months} & set(held)
        columns = [*self.schema.fields, StructField(MONTH, DateType(), True)]
        if not wanted:
            return self.spark.createDataFrame([], StructType(columns))
        schema = StructType([*columns, StructField(_VERSION, StringType(), True)])
        paths = [f"{self.root}/{_VERSION}={held[p]}/{p}" for p in sorted(wanted)]
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).drop(_VERSION)

    def replace(self, rows: DataFrame, order: list[str], months: Iterable[dt.date | None] | None = None, covers: str | None = None) -> None:
        """Commit a version in which ``rows`` stand for all rows of ``months``, or for the whole table.

        ``rows`` have the month column, and none but the months given. Range
        partitioning spreads a large month over many tasks; each file holds a run
        of rows in ``order``.
        """
        self._commit(rows, order, None if months is None else {_partition(m) for m in months}, {}, covers)

    def update(self, rows: DataFrame, order: list[str], covers: str | None = None) -> None:
        """Make ``rows`` the whole table, writing only the months that differ from the stored ones.

        Months are compared by their number of rows and a sum of row hashes, kept with each version.
        The first version has nothing to compare with, so its hashes come from the written files,
        which are cheaper to read than ``rows`` may be to compute.
        """
        latest = self.latest()
        if latest is None:
            self._commit(rows, order, None, None, covers)
            return
        found = self._digests(rows)
        gone = set(latest["months"]) - set(found)
        changed = {p for p, d in found.items() if latest["digests"].get(p) != d}
        if changed != set(found):
            name = F.concat(F.lit(f"{MONTH}="), F.coalesce(F.col(MONTH).cast("string"), F.lit(_partition(None).split("=")[1])))
            rows = rows.where(name.isin(sorted(changed)))
        self._commit(rows, order, changed | gone, {p: found[p] for p in changed}, covers)

    def _digests(self, rows: DataFrame) -> dict[str, str]:
        """What tells each month's rows from others: their number and a sum of their hashes."""
        digest = F.concat_ws("_", F.count(F.lit(1)), F.sum(F.xxhash64(*self.schema.fieldNames()).cast("decimal(38,0)")))
        return {_partition(r[MONTH]): r["digest"] for r in rows.groupBy(MONTH).agg(digest.alias("digest")).collect()}

    def _commit(self, rows: DataFrame, order: list[str], replaced: set[str] | None, digests: dict[str, str] | None, covers: str | None) -> None:
        latest, version = self.latest(), new_version()
        columns, written = [MONTH, *order], set()
        if replaced is None or replaced:
            folder = f"{self.root}/{_VERSION}={version}"
            laid_out = rows.select(*self.schema.fieldNames(), MONTH).repartitionByRange(*columns).sortWithinPartitions(*columns)
            laid_out.write.mode("errorifexists").partitionBy(MONTH).parquet(folder)
            files, path = hadoop_path(self.spark, folder)
            written = {s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()}
            self._made |= {(version, p) for p in written}
        if digests is None:
            stored = self.spark.read.schema(StructType([*self.schema.fields, StructField(MONTH, DateType(), True)]))
            digests = self._digests(stored.parquet(folder)) if written else {}

        def others(name: str) -> dict[str, str]:
            return {p: v for p, v in latest[name].items() if p not in replaced} if latest and replaced is not None else {}

        record = (version, others("months") | dict.fromkeys(written, version), others("digests") | digests, covers, time.time_ns())
        self.spark.createDataFrame([record], _LOG).coalesce(1).write.mode("append").json(f"{self.root}/_versions")

    def newest(self, condition: Column, n: int) -> DataFrame:
        """Rows of as many of the newest months as hold ``n`` rows that meet a condition.

        It looks at the newest month first, and each time at as many more as before.
        """
        months, found, seen = self.months(), 0, 0
        while found < n and seen < len(months):
            more = months[seen : 2 * seen + 1]
            found, seen = found + self.read(more).where(condition).limit(n).count(), seen + len(more)
        return self.read(months[:seen] if found >= n else None).where(condition)

    def remove_superseded(self) -> None:
        """Delete the months that this object wrote and that the current version no longer uses.

        What other runs wrote stays, so their readers are never disturbed.
        """
        latest = self.latest()
        used = {(v, p) for p, v in latest["months"].items()} if latest else set()
        for version, partition in self._made - used:
            files, path = hadoop_path(self.spark, f"{self.root}/{_VERSION}={version}/{partition}")
            files.delete(path, True)
        self._made &= used
