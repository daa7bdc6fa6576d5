"""Jobs that write table sets: marts, reports, dashboards, exports, warehouse loads and yard state.

Every set is written as one new version and made visible by a single commit (see
:mod:`portwise.sources.store`), so readers never see half a refresh. Shared intermediates (the
marts) are written once and read back, which also cuts the lineage of the later steps.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import analysis, dashboards, key_changes, maintenance, marts, quality, restow, summaries, yard, yard_history
from ..schemas import TABLES, WAREHOUSE_TABLES, key_column
from ..session import scratch_path
from ..sources import files, store
from ..sources.warehouse import Warehouse
from .jobs import folded_commands, validated_commands


def _counts(spark: SparkSession, root: str, version: str, names: list[str], label: str) -> DataFrame:
    rows = [(n, spark.read.parquet(store.table_path(root, n, version)).count()) for n in names]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def _materialise(spark: SparkSession, wh: Warehouse, root: str, names: list[str], version: str) -> Warehouse:
    """Write the named staging tables and marts (staging first) and return a warehouse reading them."""
    order = ["calendar_dim_date", "stg_port_calls", "stg_cargo_movements", *marts.MARTS]
    read_back: dict[str, DataFrame] = {}
    current = wh
    for name in [n for n in order if n in names]:
        df = current.calendar if name == "calendar_dim_date" else current.mart(name)
        path = store.write_version(df, root, name, version)
        read_back[name] = spark.read.parquet(path)
        current = current.with_tables(**{name: read_back[name]})
    return current


def materialise_marts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the calendar, both staging tables and the nine marts as one published version."""
    out = out or scratch_path(spark, "marts")
    names = ["calendar_dim_date", "stg_port_calls", "stg_cargo_movements", *marts.MARTS]
    version = store.new_version()
    _materialise(spark, Warehouse.open(spark, path), out, names, version)
    store.commit(spark, out, version, names)
    return _counts(spark, out, version, names, "table_name")


def analysis_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run the seven business queries in one job and publish each result as a table."""
    out = out or scratch_path(spark, "analysis")
    version = store.new_version()
    needed = ["mart_port_comparison_annual", "mart_terminal_performance", "mart_vessel_performance",
              "mart_route_analysis", "mart_port_monthly_throughput", "mart_carrier_market_share"]
    wh = _materialise(spark, Warehouse.open(spark, path), f"{out}/_marts", needed, version)
    for name, query in analysis.BUSINESS_QUERIES.items():
        store.write_version(query(wh), out, name, version)
    store.commit(spark, out, version, list(analysis.BUSINESS_QUERIES))
    return _counts(spark, out, version, list(analysis.BUSINESS_QUERIES), "query_name")


def dashboard_refresh(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Refresh every dashboard dataset from marts computed once; publish them together."""
    out = out or scratch_path(spark, "dashboards")
    version = store.new_version()
    needed = ["mart_port_monthly_throughput", "mart_vessel_dwell_analysis", "mart_cargo_by_route_and_direction",
              "mart_carrier_market_share", "mart_port_comparison_annual", "mart_vessel_performance"]
    wh = _materialise(spark, Warehouse.open(spark, path), f"{out}/_marts", needed, version)
    for name, dataset in dashboards.DATASETS.items():
        store.write_version(dataset(wh), out, name, version)
    store.commit(spark, out, version, list(dashboards.DATASETS))
    return _counts(spark, out, version, list(dashboards.DATASETS), "dataset")


def csv_export(spark: SparkSession, path: str, out: str | None = None, datasets: bool = True) -> DataFrame:
    """Export every mart (and dashboard dataset) as a header CSV folder for downstream tools.

    The marts are materialised once as Parquet and both exports read them, so no mart is computed
    twice. Returns the monthly throughput export read back as text.
    """
    out = out or scratch_path(spark, "csv")
    version = store.new_version()
    wh = _materialise(spark, Warehouse.open(spark, path), f"{out}/_marts", list(marts.MARTS), version)
    for name in marts.MARTS:
        files.write_csv(wh.mart(name), f"{out}/{name}")
    if datasets:
        for name, dataset in dashboards.DATASETS.items():
            files.write_csv(dataset(wh), f"{out}/{name}")
    back = files.read_csv_as_text(spark, f"{out}/mart_port_monthly_throughput")
    return back.select("port_name", "year", "month", "total_teu", "import_export_ratio")


def write_partitioned_facts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write both facts partitioned by year, sorted by port then date within each partition."""
    out = out or scratch_path(spark, "facts")
    wh = Warehouse.open(spark, path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    files.write_partitioned_by_year(wh.fact_port_calls, f"{out}/fact_port_calls", "year",
                                    ["port_key", "date_key"], partitions)
    cargo = wh.fact_cargo_movements.withColumn("year", F.expr("date_key div 10000").cast("int"))
    files.write_partitioned_by_year(cargo, f"{out}/fact_cargo_movements", "year", ["port_key", "date_key"],
                                    partitions)
    counts = [
        spark.read.parquet(f"{out}/{t}").groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), F.col("year").cast("int").alias("year"), "row_count")
        for t in ("fact_port_calls", "fact_cargo_movements")
    ]
    return counts[0].unionByName(counts[1])


def facts_by_call(spark: SparkSession, path: str, name: str | None = None, groups: int = 64) -> DataFrame:
    """Store both facts in ``groups`` buckets by call, and count what each bucket holds.

    The tables ``<name>_calls`` and ``<name>_cargo`` are bucketed and sorted by port_call_id, so matching
    cargo to its call shuffles nothing. Rows appended with ``files.write_by_key`` and the same number of
    groups join the right bucket. Orphan batches name no call.
    """
    name = name or f"facts_{uuid.uuid4().hex[:12]}"
    wh, key = Warehouse.open(spark, path), "port_call_id"
    calls = files.write_by_key(wh.fact_port_calls, f"{name}_calls", key, groups)
    cargo = files.write_by_key(wh.fact_cargo_movements, f"{name}_cargo", key, groups)
    per_call = calls.groupBy(key).agg(F.count(F.lit(1)).alias("calls"))
    batches = cargo.groupBy(key).agg(F.count(F.lit(1)).alias("batches"))
    known = F.coalesce("calls", F.lit(0))
    return per_call.join(batches, key, "full_outer").groupBy(files.group_of(key, groups).alias("group_no")).agg(
        F.sum(known).alias("calls"), F.coalesce(F.sum("batches"), F.lit(0)).alias("cargo_batches"),
        F.coalesce(F.sum(F.when(known == 0, F.col("batches"))), F.lit(0)).alias("orphan_batches"),
    )


def read_partitioned_fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A fact written by :func:`write_partitioned_facts`, with exactly its declared columns."""
    return spark.read.parquet(f"{root}/{table}").select(*[c.name for c in TABLES[table]])


# Warehouse loads.
def _typed(wh: Warehouse, table: str) -> DataFrame:
    src = wh.table(table)
    return quality.with_defaults(src.select(*[F.col(c.name).cast(c.dtype) for c in TABLES[table]]), table)


def _row_reasons(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every input row with the array of rules it breaks (row, key and reference rules)."""
    out = {}
    rules = quality.row_rules()
    for t, df in tables.items():
        key = key_column(t)
        checks = [F.when(~F.coalesce(check, F.lit(True)), F.lit(name)) for name, check in rules.get(t, [])]
        flagged = df.withColumn("__reasons", F.array(*checks) if checks else F.array().cast("array<string>"))
        for cols in [(key,), *quality.NATURAL_KEYS.get(t, ())]:
            dups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(
                *cols, F.lit(f"duplicate_{'+'.join(cols)}").alias("__dup"))
            flagged = flagged.join(dups, list(cols), "left").withColumn(
                "__reasons", F.concat("__reasons", F.array("__dup"))).drop("__dup")
        for child, col, parent, parent_col in quality.FOREIGN_KEYS:
            if child != t or parent not in tables:
                continue
            parents = tables[parent].select(F.col(parent_col).alias(col)).distinct().withColumn("__ok", F.lit(True))
            flagged = flagged.join(parents, col, "left").withColumn(
                "__reasons", F.concat("__reasons", F.array(
                    F.when(F.col(col).isNotNull() & F.col("__ok").isNull(), F.lit(f"orphan_{col}"))))).drop("__ok")
        out[t] = flagged.withColumn("reasons", F.array_compact("__reasons")).drop("__reasons").select(
            *df.columns, "reasons")
    return out


def warehouse_full_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Replace the warehouse from raw files all or nothing; empty output and no publish on any violation."""
    out = out or scratch_path(spark, "warehouse")
    wh = Warehouse.open(spark, path)
    tables = {t: _typed(wh, t) for t in WAREHOUSE_TABLES}
    checked = _row_reasons(tables)
    violations = reduce(lambda a, b: a.unionByName(b), [
        df.where(F.size("reasons") > 0).select(F.lit(t).alias("table_name")) for t, df in checked.items()
    ])
    if violations.limit(1).count() > 0:
        return spark.createDataFrame([], "table_name string, rows_loaded bigint")
    version = store.publish(spark, out, tables)
    return _counts(spark, out, version, list(tables), "table_name").withColumnRenamed("row_count", "rows_loaded")


def warehouse_load_with_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load valid rows and quarantine violating ones with their reasons, as one published version."""
    out = out or scratch_path(spark, "warehouse")
    wh = Warehouse.open(spark, path)
    checked = _row_reasons({t: _typed(wh, t) for t in WAREHOUSE_TABLES})
    version = store.new_version()
    names = []
    for t, df in checked.items():
        store.write_version(df.where(F.size("reasons") == 0).drop("reasons"), out, t, version)
        store.write_version(df.where(F.size("reasons") > 0), out, f"quarantine_{t}", version)
        names += [t, f"quarantine_{t}"]
    store.commit(spark, out, version, names)
    rows = [
        (t, spark.read.parquet(store.table_path(out, t, version)).count(),
         spark.read.parquet(store.table_path(out, f"quarantine_{t}", version)).count())
        for t in WAREHOUSE_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_quarantined bigint")


def append_load(spark: SparkSession, target: str, batch: dict[str, DataFrame]) -> DataFrame:
    """Append a batch of fact rows to the warehouse at ``target``, all or nothing.

    A batch row fails when its key already exists or occurs twice in the batch; any failure leaves
    the warehouse unchanged. The tables of a batch are one version, visible once all are written
    (read them with :func:`store.read_all`). Returns the failing keys as (table_name, row_key, reason).
    """
    failures = []
    for t, rows in batch.items():
        key = key_column(t)
        keys = rows.select(key)
        failing = keys.groupBy(key).count().where("count > 1").select(key)
        existing = store.read_all(spark, target, t)
        if existing is not None:
            failing = failing.unionByName(keys.join(existing.select(key), key, "left_semi"))
        failures.append(failing.distinct().select(
            F.lit(t).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
            F.lit("duplicate key").alias("reason")))
    failed = reduce(lambda a, b: a.unionByName(b), failures)
    if failed.isEmpty():
        store.publish(spark, target, batch)
    return failed


def repair_call_durations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Correct calls whose stored hours disagree with their times, and refresh the marts from them.

    Corrected calls, those set aside because their times can't be right, staging and marts are published
    together. Returns how the monthly port means change. Another run with the same ``out`` starts from the
    calls published there; when nothing is left to correct it publishes nothing.
    """
    out = out or scratch_path(spark, "repair")
    wh = Warehouse.open(spark, path)
    published = store.read_latest(spark, out, "fact_port_calls")
    calls = published if published is not None else wh.fact_port_calls
    version = store.new_version()
    judged = spark.read.parquet(store.write_version(quality.judge_call_durations(calls), f"{out}/_work", "judged", version))
    changed = judged.where(F.col("repair") == "corrected")
    if published is None or not changed.isEmpty():
        corrected = store.write_version(quality.corrected_durations(judged, calls.columns), out, "fact_port_calls", version)
        aside = judged.where(F.col("repair") == "quarantined").drop("repair", "mismatches")
        store.write_version(aside, out, "quarantine_fact_port_calls", version)
        names = ["stg_port_calls", "stg_cargo_movements", *marts.MARTS]
        _materialise(spark, wh.with_tables(fact_port_calls=spark.read.parquet(corrected)), out, names, version)
        store.commit(spark, out, version, ["fact_port_calls", "quarantine_fact_port_calls", *names])
    means = {"avg_waiting_hours": "berth_waiting_hours", "avg_berth_hours": "at_berth_hours",
             "avg_turnaround_hours": "turnaround_hours"}
    repaired = {name: f"new_{c}" for name, c in means.items()}
    both = judged.withColumns({
        f"new_{c}": F.when(F.col("repair") == "corrected", F.col(d)).otherwise(F.col(c)) for c, d in quality.DURATIONS.items()
    })
    shown = [c for name in means for c in (f"old_{name}", f"new_{name}")]
    return (
        both.groupBy("port_key", "year", "month")
        .agg(F.count_if(F.col("repair") == "corrected").alias("corrected_calls"),
             *marts.monthly_hours("old_", means), *marts.monthly_hours("new_", repaired))
        .where((F.col("corrected_calls") > 0) & F.col("year").between(wh.calendar_start.year, wh.calendar_end.year))
        .join(wh.dim_port.select("port_key"), "port_key")
        .select("port_key", "year", "month", "corrected_calls", *shown)
    )


# Yard.
def yard_batch_apply(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the whole command log: master, audit log, rejects and occupancy published together."""
    out = out or scratch_path(spark, "yard")
    wh = Warehouse.open(spark, path)
    validated = validated_commands(wh)
    version = store.new_version()
    folded_path = store.write_version(folded_commands(wh), f"{out}/_work", "folded", version)
    folded = spark.read.parquet(folded_path)
    state_path = store.write_version(yard.container_state(validated), out, "container_state", version)
    state = spark.read.parquet(state_path)
    store.write_version(yard.event_log(folded), out, "container_event_log", version)
    store.write_version(yard.rejected(folded), out, "rejected_commands", version)
    store.write_version(yard.yard_occupancy(wh.ops_yard_block, state), out, "yard_occupancy", version)
    names = ["container_state", "container_event_log", "rejected_commands", "yard_occupancy"]
    store.commit(spark, out, version, names)
    return _counts(spark, out, version, names, "table_name")


def merge_container_state(spark: SparkSession, root: str, batch: DataFrame, wh: Warehouse) -> DataFrame:
    """Fold a later batch of commands onto the latest published master and publish the result."""
    prior = store.read_latest(spark, root, "container_state")
    merged = yard.container_state(validated_commands(wh, batch), prior)
    version = store.publish(spark, root, {"container_state": merged})
    return spark.read.parquet(store.table_path(root, "container_state", version))


def carry_key_changes(
    spark: SparkSession, path: str, changes: dict[str, DataFrame], out: str | None = None
) -> DataFrame:
    """Follow changed keys to their end and publish the yard's blocks and audit log with the final ones.

    ``changes`` maps port_key, terminal_key and container_number to pairs of old_key and new_key. Returns
    one row per child column and changed value in it. Another run with the same ``out`` starts from the
    tables published there, where no value is left to change.
    """
    out = out or scratch_path(spark, "keys")
    wh = Warehouse.open(spark, path)
    blocks, log = (store.read_latest(spark, out, t) for t in ("ops_yard_block", "container_event_log"))
    children = {
        "ops_yard_block": (blocks if blocks is not None else wh.ops_yard_block, ["port_key", "terminal_key"]),
        "container_event_log": (log if log is not None else yard.event_log(folded_commands(wh)), ["container_number"]),
    }
    version, reports, carried = store.new_version(), [], {}
    for table, (rows, columns) in children.items():
        rows = spark.read.parquet(store.write_version(rows, f"{out}/_work", table, version))
        carried[table] = rows
        for column in columns:
            followed = key_changes.follow_changes(changes[column])
            counts = rows.groupBy(F.col(column).alias("old_key")).agg(F.count(F.lit(1)).alias("row_count"))
            reports.append(counts.join(followed, "old_key").select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("old_key").cast("string"),
                F.col("new_key").cast("string"), "changes", "in_cycle", "row_count"))
            carried[table] = key_changes.carry_keys(carried[table], followed, column)
    store.publish(spark, out, carried, version)
    return reduce(lambda a, b: a.unionByName(b), reports)


def replay_rejected_commands(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Repair mistyped container numbers, apply the whole log again, and report on what was rejected before.

    Publishes the master, the audit log and the commands still rejected. An accepted command has no reasons.
    """
    out = out or scratch_path(spark, "replay")
    wh = Warehouse.open(spark, path)
    repaired, version = yard.repair_numbers(wh.yard_commands), store.new_version()
    replayed = spark.read.parquet(store.write_version(folded_commands(wh, repaired), f"{out}/_work", "folded", version))
    store.publish(spark, out, {
        "container_state": yard.container_state(replayed.select(*yard.COMMAND_COLUMNS, "reasons", "valid")),
        "container_event_log": yard.event_log(replayed), "rejected_commands": yard.rejected(replayed),
    }, version)
    still = spark.read.parquet(store.table_path(out, "rejected_commands", version)).select("seq", "reasons")
    before = yard.rejected(folded_commands(wh)).select("seq")
    return replayed.select("seq", "kind", "container_number").join(before, "seq").join(still, "seq", "left").select(
        "seq", "kind", "container_number", F.col("reasons").isNull().alias("accepted"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
    )


#: Periods of the summary by default: a year, some months across its quarters, and one day.
PERIODS = [(date(2024, 1, 1), date(2024, 12, 31)), (date(2024, 2, 10), date(2024, 5, 20)), (date(2024, 7, 4), date(2024, 7, 4))]


def period_summary_approx(
    spark: SparkSession, path: str, periods: list[tuple[date, date]] = PERIODS, out: str | None = None
) -> DataFrame:
    """Store daily summaries per terminal, and answer for every period from them alone."""
    out = out or scratch_path(spark, "summaries")
    wh = Warehouse.open(spark, path)
    store.publish(spark, out, {"daily_containers": summaries.daily_containers(yard.event_log(folded_commands(wh))),
                               "daily_turnarounds": summaries.daily_turnarounds(wh.fact_port_calls)})
    stored = [store.read_latest(spark, out, name) for name in ("daily_containers", "daily_turnarounds")]
    return summaries.period_summary(*stored, wh.dim_terminal, periods)


def store_reservations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append the maintenance requests not stored yet as reservations, and return the whole table.

    Their ids continue after the largest one stored, in request order. A request is stored once.
    """
    out = out or scratch_path(spark, "maintenance")
    wh, table = Warehouse.open(spark, path), "ops_maintenance_block"
    stored, requests, largest = store.read_all(spark, out, table), wh.maintenance_requests, 0
    if stored is not None:
        requests = requests.join(stored.select("request_seq"), "request_seq", "left_anti")
        largest = stored.agg(F.max("maintenance_id")).first()[0] or 0
    store.publish(spark, out, {table: maintenance.reserve_maintenance(requests, wh.dim_terminal, largest)})
    return store.read_all(spark, out, table)


def _stored_state(spark: SparkSession, wh: Warehouse, out: str | None) -> DataFrame:
    """The container master, published once for the steps that read it several times."""
    out = out or scratch_path(spark, "yard")
    version = store.publish(spark, out, {"container_state": yard.container_state(validated_commands(wh))})
    return spark.read.parquet(store.table_path(out, "container_state", version))


def stack_check(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """How deep every container is buried, and which share a slot or hang in the air."""
    return restow.stack_check(_stored_state(spark, Warehouse.open(spark, path), out))


def restow_plan(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """A free, suitable slot for every misplaced container, outside blocks now under maintenance.

    "Now" is when the latest yard command was received.
    """
    wh = Warehouse.open(spark, path)
    latest = wh.yard_commands.agg(F.max(F.unix_micros("received_at"))).first()[0]
    reserved = maintenance.reserve_maintenance(wh.maintenance_requests, wh.dim_terminal)
    closed = maintenance.active_maintenance(reserved, F.timestamp_micros(F.lit(latest).cast("long")))
    return restow.restow_plan(_stored_state(spark, wh, out), wh.ops_yard_block, closed)


def _snapshot_history(spark: SparkSession, root: str) -> DataFrame | None:
    """End-of-day rows of the newest run that covers each day; None before the first run."""
    runs = store.read_all(spark, root, "runs")
    if runs is None:
        return None
    later = Window.orderBy("run").rowsBetween(1, Window.unboundedFollowing)  # one row per run
    valid = runs.withColumn("until", F.min("from_day").over(later))
    rows = spark.read.parquet(f"{root}/snapshots").join(F.broadcast(valid), F.col("version") == F.col("run"))
    return rows.where(F.col("until").isNull() | (F.col("day") < F.col("until"))).drop("version", *valid.columns)


def incremental_container_state(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the master day by day, each day folded onto the previous one; daily container counts.

    Every run writes, as one committed version partitioned by day, the end-of-day rows of the
    containers that changed on each day; the snapshot of a day is the latest row per container up to
    it. A rerun finds the earliest day with commands that no run has folded, starts from the snapshot
    before it and replaces the rows from that day on, so a day that was only half received is completed.
    """
    out = out or scratch_path(spark, "daily")
    wh = Warehouse.open(spark, path)
    commands = wh.yard_commands
    day = yard.utc_day(F.col("received_at"))
    received = commands.groupBy(day.alias("day")).agg(F.count_distinct("seq").alias("commands"))
    history = _snapshot_history(spark, out)
    prior = before = None
    if history is not None:
        folded = store.read_latest(spark, out, "folded_days").select("day", F.col("commands").alias("folded"))
        missing = received.join(folded, "day", "left").where(~F.col("commands").eqNullSafe(F.col("folded")))
        first = missing.agg(F.min("day")).first()[0]
        if first is None:
            return yard_history.daily_container_counts(commands, history.withColumn("exists", F.lit(True)))
        earlier = history.where(F.col("day") < F.lit(first))
        if not earlier.isEmpty():
            before = first - timedelta(days=1)
            prior = earlier.groupBy("container_number").agg(
                F.max_by(F.struct(*yard.STATE_COLUMNS), "day").alias("s")).select("s.*")
        commands_left = commands.where(day >= F.lit(first))
    else:
        first, commands_left = received.agg(F.min("day")).first()[0], commands
        if first is None:  # no commands, so no days to store
            return yard_history.daily_container_counts(
                commands, yard_history.daily_states(validated_commands(wh), yard_history.DAY_THEN_SEQ))
    states = yard_history.daily_states(validated_commands(wh, commands_left), yard_history.DAY_THEN_SEQ, prior, before)
    if before is not None:
        states = states.where(F.col("day") > F.lit(before))
    changed = states.where("exists").select("day", *yard.STATE_COLUMNS, "is_standing")
    version = store.new_version()
    # Range-partitioned on (day, container) so each task writes a slice of one or two days: few files
    # per day, and a busy day is still spread over several tasks.
    (
        changed.repartitionByRange("day", "container_number")
        .write.mode("overwrite").partitionBy("day").parquet(store.table_path(out, "snapshots", version))
    )
    store.write_version(received, out, "folded_days", version)
    run = spark.createDataFrame([(version, first)], "run string, from_day date")
    store.write_version(run, out, "runs", version)
    store.commit(spark, out, version, ["snapshots", "folded_days", "runs"])
    history = _snapshot_history(spark, out).withColumn("exists", F.lit(True))
    return yard_history.daily_container_counts(commands, history)
