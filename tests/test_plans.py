"""Plan shape: no Python in the hot path, no Cartesian products, pushed filters."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from isoterma.plans import analysis_jobs, document_jobs, load_jobs, validation_jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    analysis_jobs.weekday_hour_profile,
    analysis_jobs.detect_outliers,
    analysis_jobs.monthly_trend_all_zones,
    analysis_jobs.hourly_coverage,
    analysis_jobs.station_gap_runs,
    load_jobs.deduplicate_raw_feed,
    load_jobs.feed_quality_report,
    load_jobs.extract_stations,
    validation_jobs.check_foreign_keys,
    document_jobs.read_json_documents,
    document_jobs.migrate_station_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_year_filters_reach_the_parquet_scan(spark, small_dir):
    plan = plan_of(analysis_jobs.station_month_stats(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2024-01-01T00:00), LessThan(fecha,2025-01-01T00:00)]" in plan


def test_scans_read_only_the_columns_they_need(spark, small_dir):
    plan = plan_of(analysis_jobs.hourly_coverage(spark, small_dir))
    assert "ReadSchema: struct<estacion_id:string,fecha:timestamp_ntz>" in plan
