"""The feed as a stream of new readings, each reading once however late it comes again.

Spark keeps the readings seen so far in a RocksDB state store and saves only a
batch's changes to it. A batch therefore costs what it holds, however many
readings came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoterma.operators import cleaning
from isoterma.sources.store import BatchLog

#: Settings of streams that remember readings for good.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Bits of an id for the row in its partition and for the partition.
_ROW_BITS, _PARTITION_BITS = 29, 14


def first_readings(feed: DataFrame) -> DataFrame:
    """Distinct readings of a feed stream that no earlier row gave."""
    return cleaning.distinct_readings(cleaning.parse_raw_feed(feed))


def first_by_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The first row of each key of a stream, by ``order``, for ``new_rows`` to pick from.

    An updated aggregate comes with every batch that has its key. So it also keeps the times of the
    first and the latest such batch, which stay the same if a batch is replayed.
    """
    others = [c for c in rows.columns if c not in key and c not in order]
    timed = rows.withColumn("_batch", F.current_timestamp())
    return timed.groupBy(*key).agg(F.min(F.struct(*order, *others)).alias("_row"), F.min("_batch").alias("_since"), F.max("_batch").alias("_latest"))


def new_rows(batch: DataFrame) -> DataFrame:
    """Rows of a ``first_by_key`` batch whose keys no earlier batch had."""
    return batch.where("_since = _latest").drop("_since", "_latest").select("*", "_row.*").drop("_row")


def append_batch(log: BatchLog, batch_id: int, rows: DataFrame) -> None:
    """Add a batch of a stream with state to a log, once.

    A stream that stopped between storing a batch and noting so replays it. Its rows are then
    computed without being stored, since that also brings the stream's state up to date.
    """
    if not log.append(batch_id, rows):
        rows.write.format("noop").mode("overwrite").save()


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that a load rejects, with the reasons."""
    flagged = feed.withColumn("motivos", cleaning.reject_reasons(feed))
    return flagged.where(F.size("motivos") > 0)


def batch_ids(batch_id: int) -> Column:
    """Ids for the rows of one micro-batch, apart from those of any other, without sorting or counting them.

    They leave room for a million batches of 16,384 partitions with 536 million rows each.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    partition = F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    return F.lit(batch_id << (_ROW_BITS + _PARTITION_BITS)).cast("long") + partition + row
