"""Merging feed downloads into the stored facts, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from isoterma import schemas
from isoterma.plans import load_jobs
from tests.conftest import rows

LOADED = dt.datetime(2024, 6, 1)


def fact(number, value, month, day=1):
    return (number, "0000000001", "0068", value, "°C", dt.datetime(2024, month, day, 10))


def feed_row(value, month, day=1):
    time = f"{month:02}/{day:02}/2024 10:00:00 AM"
    return ("0000000001", "0068", time, value, "UNA", "D", "M", "Z", 6.0, -75.0, "TEMPERATURA", "°C", LOADED)


@pytest.fixture
def tables(spark, tmp_path):
    names = ["codigoestacion", "codigosensor", "fechaobservacion", "valorobservado", "nombreestacion", "departamento",
             "municipio", "zonahidrografica", "latitud", "longitud", "descripcionsensor", "unidadmedida", "fechacargue"]

    def write(facts=None, feed=None):
        if facts is not None:
            spark.createDataFrame(facts, schemas.OBSERVACIONES).write.mode("overwrite").parquet(f"{tmp_path}/observaciones.parquet")
        if feed is not None:
            spark.createDataFrame(feed, names).write.mode("overwrite").parquet(f"{tmp_path}/datos_provisionales.parquet")
        return str(tmp_path)

    return write


def test_merges_append_only_what_is_new(spark, tables):
    folder = tables([fact(5, 20.0, 1), fact(9, 21.0, 2)], [feed_row(20.0, 1), feed_row(22.0, 2, 3), feed_row(22.0, 2, 3)])
    merged = [fact(5, 20.0, 1), fact(9, 21.0, 2), fact(10, 22.0, 2, 3)]
    assert rows(load_jobs.merge_feed_into_facts(spark, folder)) == sorted(merged, key=lambda r: str(r[0]))
    root = load_jobs.merged_facts(spark, folder).root
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/data/**/*.parquet", recursive=True)}
    assert load_jobs.merge_feed_into_facts(spark, folder).count() == 3

    tables(feed=[feed_row(23.0, 3)])
    found = load_jobs.merge_feed_into_facts(spark, folder)
    assert {tuple(r) for r in found.collect()} == {*merged, fact(11, 23.0, 3)}
    after = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/data/**/*.parquet", recursive=True)}
    assert before.items() <= after.items() and len(after) == len(before) + 1


def test_rows_added_to_the_fact_table_between_merges_are_kept(spark, tables):
    folder = tables([fact(5, 20.0, 1)], [feed_row(22.0, 2)])
    assert {r["id"] for r in load_jobs.merge_feed_into_facts(spark, folder).collect()} == {5, 6}
    tables([fact(5, 20.0, 1), fact(6, 30.0, 4)])
    found = {tuple(r) for r in load_jobs.merge_feed_into_facts(spark, folder).collect()}
    assert found == {fact(5, 20.0, 1), fact(6, 30.0, 4), fact(7, 22.0, 2)}


def test_statistics_follow_the_merged_facts(spark, tables):
    def means(folder):
        return {r["mes"]: (r["promedio"], r["maximo"]) for r in load_jobs.incremental_station_month_stats(spark, folder).collect()}

    folder = tables([fact(1, 20.0, 1), fact(2, 10.0, 2)], [feed_row(20.0, 1)])
    assert means(folder) == {1: (20.0, 20.0), 2: (10.0, 10.0)}
    tables(feed=[feed_row(14.0, 2, 5), feed_row(8.0, 3)])
    assert means(folder) == {1: (20.0, 20.0), 2: (12.0, 14.0), 3: (8.0, 8.0)}
    assert means(folder) == {1: (20.0, 20.0), 2: (12.0, 14.0), 3: (8.0, 8.0)}


def test_readings_of_earlier_downloads_outlive_a_changed_fact_table(spark, tables):
    folder = tables([fact(5, 20.0, 1)], [feed_row(22.0, 2), feed_row(23.0, 3)])
    load_jobs.merge_feed_into_facts(spark, folder)
    tables([fact(5, 20.0, 1), fact(6, 30.0, 4)], [feed_row(24.0, 5)])
    found = {tuple(r) for r in load_jobs.merge_feed_into_facts(spark, folder).collect()}
    assert found == {fact(5, 20.0, 1), fact(6, 30.0, 4), fact(7, 23.0, 3), fact(8, 22.0, 2), fact(9, 24.0, 5)}
