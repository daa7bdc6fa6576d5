"""Jobs over a warehouse whose growing tables have no rows yet, and reservations stored in several runs."""

import os

import pytest
from pyspark.sql import functions as F

from portwise.plans import jobs, publishing
from portwise.schemas import struct_type
from portwise.sources.warehouse import Warehouse
from portwise.streaming import stay_alerts

GROWING = ["fact_port_calls", "fact_cargo_movements", "yard_commands", "maintenance_requests"]


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.001"))
    for name in ["dim_port", "dim_terminal", "dim_carrier", "dim_route", "dim_cargo_type", "dim_vessel", "dim_ship_size_class",
                 "ops_yard_block"]:
        wh.table(name).write.parquet(f"{folder}/{name}.parquet")
    for name in GROWING:
        spark.createDataFrame([], struct_type(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_slicers_without_calls_give_one_row(spark, empty):
    row = jobs.apply_slicers(spark, empty).collect()
    assert len(row) == 1 and (row[0].first_month, row[0].last_month, row[0].total_calls) == (None, None, 0)


@pytest.mark.parametrize("job", [
    jobs.daily_yard_occupancy, publishing.incremental_container_state, publishing.restow_plan, publishing.stack_check,
    jobs.block_closures, jobs.maintenance_conflicts, publishing.repair_call_durations, publishing.store_reservations,
    jobs.check_foreign_keys, stay_alerts.stream_overstay_alerts,
])
def test_jobs_without_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).where("table_name <> 'ops_yard_block'" if job is jobs.check_foreign_keys else "true").count() == 0


def test_reservations_are_stored_once_with_growing_ids(spark, data_root, tmp_path):
    wh = Warehouse.open(spark, os.path.join(data_root, "odd"))
    for name, rows in {"a": wh.maintenance_requests.where("request_seq % 3 < 2"), "b": wh.maintenance_requests}.items():
        rows.write.parquet(f"{tmp_path}/{name}/maintenance_requests.parquet")
        wh.dim_terminal.write.parquet(f"{tmp_path}/{name}/dim_terminal.parquet")
    first = publishing.store_reservations(spark, f"{tmp_path}/a", f"{tmp_path}/out").toPandas()
    again = publishing.store_reservations(spark, f"{tmp_path}/a", f"{tmp_path}/out")
    assert again.count() == len(first)
    both = publishing.store_reservations(spark, f"{tmp_path}/b", f"{tmp_path}/out").toPandas().sort_values("maintenance_id")
    assert both.maintenance_id.tolist() == list(range(1, len(both) + 1))
    assert both.request_seq[: len(first)].tolist() == sorted(first.request_seq) and both.request_seq.is_unique
    assert len(both) == jobs.reserve_maintenance(spark, f"{tmp_path}/b").count() > len(first)


def test_reference_checks_scan_each_child_once(spark, data_root):
    plan = jobs.check_foreign_keys(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cargo_movement_id") and sum("Relation" in x and "cargo_movement_id" in x for x in plan.split("\n")) == 1


def test_fold_runs_one_pass_over_the_log(spark, data_root):
    folded = jobs.folded_commands(Warehouse.open(spark, os.path.join(data_root, "sf0.001")))
    plan = folded.where(F.col("accepted"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in x and "received_at" in x for x in plan.split("\n")) <= 2  # the rows, and their summary per range
