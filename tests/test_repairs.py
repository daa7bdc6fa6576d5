"""Corrected calls, changed keys and facts stored by call, on made-up rows and whole tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from builders import call, warehouse
from portwise.operators import marts
from portwise.operators.key_changes import carry_keys, follow_changes
from portwise.plans import publishing
from portwise.sources import files, store
from portwise.sources.warehouse import Warehouse


def test_repair_publishes_corrected_calls_and_marts_once(spark, tmp_path):
    at = lambda h: dt.datetime(2023, 3, 10, 8) + dt.timedelta(hours=h)
    wrong = call(1, "9.00") | dict(berth_datetime=at(2), departure_datetime=at(12))
    right = call(2, "1.00", waiting="0.00", berth="1.00")
    unknown = call(3, "5.00") | dict(berth_datetime=None)
    backwards = call(4, "5.00") | dict(berth_datetime=at(-3), departure_datetime=at(4))
    wh = warehouse(spark, [wrong, right, unknown, backwards], [])
    for name in ("dim_port", "dim_terminal", "dim_carrier", "dim_route", "dim_ship_size_class", "dim_vessel", "dim_cargo_type",
                 "fact_port_calls", "fact_cargo_movements"):
        wh.table(name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    report = publishing.repair_call_durations(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    d = Decimal
    assert [tuple(r) for r in report] == [(1, 2023, 3, 1, d("0.75"), d("1.00"), d("4.00"), d("5.25"), d("5.00"), d("5.75"))]
    calls = {r.port_call_id: r for r in store.read_latest(spark, f"{tmp_path}/out", "fact_port_calls").collect()}
    assert (calls[1].berth_waiting_hours, calls[1].at_berth_hours, calls[1].turnaround_hours) == (2, 10, 12)
    before = {r.port_call_id: r for r in wh.fact_port_calls.collect()}
    assert [calls[i] for i in (2, 3, 4)] == [before[i] for i in (2, 3, 4)]
    aside = store.read_latest(spark, f"{tmp_path}/out", "quarantine_fact_port_calls")
    assert [r.port_call_id for r in aside.collect()] == [4]
    corrected = Warehouse.open(spark, f"{tmp_path}/in").with_tables(
        fact_port_calls=store.read_latest(spark, f"{tmp_path}/out", "fact_port_calls"))
    for name, mart in marts.MARTS.items():
        published, wanted = store.read_latest(spark, f"{tmp_path}/out", name), mart(corrected)
        assert published.exceptAll(wanted).isEmpty() and wanted.exceptAll(published).isEmpty(), name
    version = store.latest_version(spark, f"{tmp_path}/out", "fact_port_calls")
    assert publishing.repair_call_durations(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
    assert store.latest_version(spark, f"{tmp_path}/out", "fact_port_calls") == version


def test_chains_of_keys_are_followed_to_their_end(spark):
    pairs = {k: k + 1 for k in range(1, 100)} | {200: 201, 201: 202, 202: 200, 210: 201, 300: 300, 400: 401}
    found = {r.old_key: r for r in follow_changes(
        spark.createDataFrame([*pairs.items(), (400, 999), (None, 1)], "old_key int, new_key int")).collect()}
    assert set(found) == set(pairs)
    for key, row in found.items():
        at, steps = key, 0
        while at in pairs and steps < 500:
            at, steps = pairs[at], steps + 1
        assert (row.new_key, row.changes, row.in_cycle) == ((key, 0, True) if steps == 500 else (at, steps, False))
    child = spark.createDataFrame([(1, 1), (1, 200), (2, None), (3, 7000)], "id int, port int")
    final = spark.createDataFrame([tuple(r) for r in found.values()], "old_key int, new_key int, changes int, in_cycle boolean")
    assert Counter(map(tuple, carry_keys(child, final, "port").collect())) == Counter([(1, 100), (1, 200), (2, None), (3, 7000)])


def test_facts_by_call_match_without_a_shuffle(spark, data_root):
    path = os.path.join(data_root, "odd")
    wh = Warehouse.open(spark, path)
    found = publishing.facts_by_call(spark, path, "test_facts", 8).toPandas()
    orphans = wh.fact_cargo_movements.join(wh.fact_port_calls, "port_call_id", "left_anti").count()
    assert found[["calls", "cargo_batches", "orphan_batches"]].sum().tolist() == [
        wh.fact_port_calls.count(), wh.fact_cargo_movements.count(), orphans]
    calls, cargo = spark.table("test_facts_calls"), spark.table("test_facts_cargo")
    assert calls.exceptAll(wh.fact_port_calls).isEmpty() and cargo.exceptAll(wh.fact_cargo_movements).isEmpty()
    plan = cargo.join(calls.hint("merge"), "port_call_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    files.write_by_key(wh.fact_port_calls.limit(5), "test_facts_calls", "port_call_id", 8, "append")
    assert spark.table("test_facts_calls").count() == wh.fact_port_calls.count() + 5
    for table in ("test_facts_calls", "test_facts_cargo"):
        spark.sql(f"DROP TABLE {table}")
