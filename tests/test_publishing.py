import contextlib
import io
import os

from pyspark.sql import functions as F

from portwise.plans import jobs, publishing
from portwise.sources import store


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_materialised_marts_equal_direct_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "marts")
    counts = {r.table_name: r.row_count for r in publishing.materialise_marts(spark, sf0001, out=out).collect()}
    assert len(counts) == 12
    for name in ("mart_port_throughput", "mart_route_analysis", "stg_cargo_movements"):
        written = store.read_latest(spark, out, name)
        assert written.count() == counts[name]
        assert _same(written, getattr(jobs, name)(spark, sf0001))


def test_partitioned_facts_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "facts")
    counts = {(r.table_name, r.year): r.row_count for r in publishing.write_partitioned_facts(spark, sf0001, out=out).collect()}
    calls = spark.read.parquet(os.path.join(sf0001, "fact_port_calls.parquet"))
    assert sum(v for (t, _), v in counts.items() if t == "fact_port_calls") == calls.count()
    back = publishing.read_partitioned_fact(spark, out, "fact_port_calls")
    assert _same(back, calls)
    only_2023 = spark.read.parquet(f"{out}/fact_port_calls").where(F.col("year") == 2023)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        only_2023.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in buffer.getvalue()
    assert only_2023.count() == counts[("fact_port_calls", 2023)]


def test_yard_batch_apply_splits_every_command_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "yard")
    counts = {r.table_name: r.row_count for r in publishing.yard_batch_apply(spark, sf0001, out=out).collect()}
    commands = spark.read.parquet(os.path.join(sf0001, "yard_commands.parquet")).select("seq").distinct().count()
    assert counts["container_event_log"] + counts["rejected_commands"] == commands


def test_append_is_all_or_nothing(spark, sf0001, tmp_path):
    calls = spark.read.parquet(os.path.join(sf0001, "fact_port_calls.parquet"))
    cargo = spark.read.parquet(os.path.join(sf0001, "fact_cargo_movements.parquet"))
    target = str(tmp_path / "warehouse")
    halves = [{"fact_port_calls": calls.where(f"port_call_id % 2 = {k}"), "fact_cargo_movements": cargo.where(f"port_call_id % 2 = {k}")}
              for k in (0, 1)]
    assert publishing.append_load(spark, target, halves[0]).count() == 0
    before = store.read_all(spark, target, "fact_port_calls").count()
    broken = halves[1] | {"fact_cargo_movements": halves[1]["fact_cargo_movements"].withColumn("teu_count", F.expr("raise_error('made up')").cast("int"))}
    with contextlib.suppress(Exception):
        publishing.append_load(spark, target, broken)
    assert store.read_all(spark, target, "fact_port_calls").count() == before
    assert publishing.append_load(spark, target, halves[1]).count() == 0
    assert _same(store.read_all(spark, target, "fact_port_calls"), calls)
    assert _same(store.read_all(spark, target, "fact_cargo_movements"), cargo)
    assert publishing.append_load(spark, target, halves[1]).count() > 0


def test_daily_master_completes_a_day_cut_at_noon(spark, sf0001, tmp_path):
    folder, out = tmp_path / "tables", str(tmp_path / "daily")
    folder.mkdir()
    for name in os.listdir(sf0001):
        if name != "yard_commands.parquet":
            (folder / name).symlink_to(os.path.join(sf0001, name))
    commands = spark.read.parquet(os.path.join(sf0001, "yard_commands.parquet"))
    (folder / "yard_commands.parquet").symlink_to(tmp_path / "first")
    commands.where("received_at < timestamp'2024-06-15 12:00:00'").write.parquet(str(tmp_path / "first"))
    publishing.incremental_container_state(spark, str(folder), out=out)
    whole = publishing.incremental_container_state(spark, sf0001, out=str(tmp_path / "once")).collect()
    for _ in range(2):  # the second rerun finds nothing new
        assert publishing.incremental_container_state(spark, sf0001, out=out).collect() == whole
