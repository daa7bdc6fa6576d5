"""Physical plans: dimensions broadcast, filters and columns pushed to the scan, no Python in the
hot path, and the per-container top-n limited before its shuffle."""

import contextlib
import io

import pytest

from portwise.plans import jobs


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", [
    "mart_port_monthly_throughput", "mart_vessel_dwell_analysis", "mart_carrier_market_share", "annual_throughput",
    "container_state", "container_event_log", "daily_yard_occupancy", "maintenance_conflicts", "check_rows",
])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_star_join_broadcasts_dimensions(spark, sf001):
    plan = _plan(jobs.mart_vessel_dwell_analysis(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in plan


def test_slicer_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.apply_slicers(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "fact_port_calls" in block]
    assert any("PushedFilters" in s and "port_key" in s.split("PushedFilters")[1].split("\n")[0] for s in scans)
    cards = _plan(jobs.kpi_cards(spark, sf001))
    cargo_scan = [b for b in cards.split("\n\n") if "Scan parquet" in b and "fact_cargo_movements" in b][0]
    assert "ReadSchema: struct<teu_count:int>" in cargo_scan


def test_event_history_limits_groups_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.event_history(spark, sf001))


def test_facts_are_aggregated_before_joining(spark, sf001):
    plan = _plan(jobs.mart_carrier_market_share(spark, sf001))
    # Cargo is reduced to one row per call (partial and final aggregate) before it meets the calls.
    assert plan.count("Keys [1]: [port_call_id") >= 2
