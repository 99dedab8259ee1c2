"""The fact table by months: commits, superseded files, and the monthly downloads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.operators import cleaning
from isoterma.plans import backfill_jobs, load_jobs
from isoterma.sources.monthly import MonthlyTable
from tests.test_merge import fact, feed_row, tables

__all__ = ["tables"]


def published(row, *when):
    return (*row[:-1], dt.datetime(*when, tzinfo=dt.timezone.utc))


def audit(spark, folder):
    return [tuple(r) for r in backfill_jobs.backfill_monthly_downloads(spark, folder).orderBy("descarga").collect()]


@pytest.fixture
def downloads(tables):
    """Two downloads; the second repeats a reading, brings one that is stored, and a late one of January."""
    feed = [
        published(feed_row(22.0, 1), 2024, 1, 31, 23, 59),
        published(feed_row(22.0, 1), 2024, 2, 1),
        published(feed_row(21.0, 2), 2024, 2, 2),
        published(feed_row(23.0, 1, 9), 2024, 2, 3),
        published(feed_row(24.0, 2, 5), 2024, 2, 5),
        published(feed_row(None, 2, 5), 2024, 2, 29, 23, 59, 59),
    ]
    return tables([fact(5, 20.0, 1), fact(9, 21.0, 2)], feed)


EXPECTED = [(dt.date(2024, 1, 1), 1, 0, 1, 3), (dt.date(2024, 2, 1), 5, 1, 2, 5)]


def test_downloads_are_audited_in_order(spark, downloads):
    assert audit(spark, downloads) == EXPECTED
    assert load_jobs.merge_feed_into_facts(spark, downloads).count() == 5


def test_the_feed_is_compared_once_for_all_downloads(spark, downloads, monkeypatch):
    parse, calls = cleaning.parse_raw_feed, []
    monkeypatch.setattr(cleaning, "parse_raw_feed", lambda feed: calls.append(1) or parse(feed))
    assert audit(spark, downloads) == EXPECTED
    assert len(calls) == 1


def stored_files(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return set(glob.glob(f"{root}/isoterma/monthly_downloads/**/*.parquet", recursive=True))


def test_reruns_store_nothing_and_superseded_months_are_deleted(spark, downloads):
    before = stored_files(spark)
    audit(spark, downloads)
    written = stored_files(spark) - before
    for _ in range(3):
        assert audit(spark, downloads) == EXPECTED
    assert stored_files(spark) - before == written
    (root,) = {p.split("/_version=")[0] for p in written}
    table = MonthlyTable(spark, root, schemas.OBSERVACIONES)
    assert {p.split("/_version=")[1].rsplit("/", 1)[0] for p in written} == {f"{v}/{m}" for m, v in table.latest()["months"].items()}
    assert {r["id"] for r in table.read().collect()} == {5, 9, 10, 11, 12}


def test_a_stopped_backfill_goes_on(spark, downloads, monkeypatch):
    replace, calls = MonthlyTable.replace, []

    def failing(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        replace(self, *args, **kwargs)

    monkeypatch.setattr(MonthlyTable, "replace", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        audit(spark, downloads)
    assert audit(spark, downloads) == EXPECTED
    assert len(calls) == 4


def test_months_that_are_not_replaced_stay(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "t"), schemas.SENSORES)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    def rows(*values):
        return spark.createDataFrame(values, "id string, nombre string, mes date")

    assert table.read().count() == 0 and table.months() == []
    table.replace(rows(("1", "a", january), ("2", "b", february), ("3", "c", None)), ["id"])
    reader = table.read([january])
    table.replace(rows(("4", "d", february)), ["id"], [february])
    assert {r["id"] for r in table.read().collect()} == {"1", "3", "4"}
    table.remove_superseded()
    assert [r["id"] for r in reader.collect()] == ["1"]
    assert [r["id"] for r in table.read([february]).collect()] == ["4"] and table.months() == [february, january]
    table.replace(rows(), ["id"], [january, None])
    assert [r["id"] for r in table.read().collect()] == ["4"]


def test_a_first_version_is_compared_by_its_files(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    table = MonthlyTable(spark, str(tmp_path / "t"), schemas.SENSORES)
    months = [("1", "A", dt.date(2024, 1, 1)), ("2", "B", dt.date(2024, 2, 1))]
    rows = spark.createDataFrame(months, "id string, nombre string, mes date")
    table.update(rows.withColumn("nombre", counted.asNondeterministic()("nombre")), ["id"])
    # Once to find the ranges of the files and once to write them.
    assert computed.value == 2 * len(months)
    first = table.latest()
    table.update(rows, ["id"])
    assert table.latest()["months"] == first["months"] and table.latest()["digests"] == first["digests"]
