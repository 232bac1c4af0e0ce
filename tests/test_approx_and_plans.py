"""Sketch-based results stay within their error bounds, and plans keep their intended shape."""

import os

import pytest
from pyspark.sql import functions as F

from courierlens.plans.registry import JOBS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _relative_errors(approx, exact, keys, col):
    joined = approx.alias("a").join(exact.alias("e"), keys)
    assert joined.count() == exact.count() == approx.count()
    rows = joined.select(F.col(f"a.{col}").alias("a"), F.col(f"e.{col}").alias("e")).collect()
    return [abs(r.a - r.e) / r.e for r in rows]


@pytest.mark.parametrize("approx_job,exact_job,keys,col", [
    ("fleet_windows_approx", "fleet_windows", ["window_start", "zone_id", "vehicle_type"],
     "unique_couriers"),
    ("available_windows_approx", "available_windows", ["window_start", "zone_id"],
     "couriers_available"),
])
def test_approx_distinct_within_bounds(spark, folder, approx_job, exact_job, keys, col):
    errors = _relative_errors(JOBS[approx_job](spark, folder), JOBS[exact_job](spark, folder), keys, col)
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def _rank_bounds(values, v):
    below = sum(x < v for x in values)
    upto = sum(x <= v for x in values)
    return below, upto


def test_approx_prep_percentiles_rank_error(spark, folder):
    approx = {r.zone_id: r for r in JOBS["prep_percentiles_approx"](spark, folder).collect()}
    prep = JOBS["prep_times"](spark, folder).select("zone_id", "prep_min").collect()
    assert set(approx) == {r.zone_id for r in prep}
    for zone, row in approx.items():
        values = [r.prep_min for r in prep if r.zone_id == zone]
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            below, upto = _rank_bounds(values, v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_approx_delay_percentiles_rank_error(spark, folder):
    approx = {r.feed: r for r in JOBS["delay_distribution_approx"](spark, folder).collect()}
    exact = {r.feed: r for r in JOBS["delay_distribution"](spark, folder).collect()}
    for feed in ("orders", "pings"):
        table = "order_events" if feed == "orders" else "courier_pings"
        values = [r.d for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(
            ((F.unix_millis("ingestion_time") - F.unix_millis("event_time")) / 1000.0).alias("d"))
            .collect()]
        n = len(values)
        assert approx[feed].rows == exact[feed].rows == n
        assert approx[feed].max_s == exact[feed].max_s == max(values)
        for q, v in ((0.5, approx[feed].p50_s), (0.9, approx[feed].p90_s), (0.99, approx[feed].p99_s)):
            below, upto = _rank_bounds(values, v)
            assert below - 0.001 * n <= q * n <= upto + 0.001 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(
    n for n in JOBS if not n.endswith("_stream") and n not in {
        "land_order_events", "land_courier_pings", "message_decode_audit",
        "publish_order_messages", "export_feed_avro", "export_feed_json", "scan_recent_files",
        "stream_window_metrics", "current_window_table", "streaming_revenue_windows"}))
def test_analytic_jobs_run_without_python(spark, folder, name):
    plan = _plan(JOBS[name](spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan, name


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(JOBS["valid_deliveries"](spark, folder))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(delivery_duration_seconds)" in plan
    plan = _plan(JOBS["orders_by_zone"](spark, folder))
    assert "ReadSchema: struct<zone_id:string,event_type:string,is_duplicate:boolean>" in plan


def test_dimension_free_scalar_jobs_avoid_joins(spark, folder):
    for name in ("surge_score", "assign_zone", "headline_kpis"):
        plan = _plan(JOBS[name](spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
