"""Runnable jobs: each takes a Spark session and a warehouse folder and returns a DataFrame.

A warehouse folder holds one Parquet dataset per table (``dim_port.parquet``, ``fact_port_calls.parquet``,
``yard_commands.parquet`` ...). Jobs that write tables take an output folder too; without one they
write under a fresh folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ordering
from ..operators import (
    analysis, dashboards, maintenance, marts, quality, staging, voyages, yard, yard_history, yard_stays,
)
from ..sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _over_warehouse(op: Callable[[Warehouse], DataFrame], name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, path: str) -> DataFrame:
        return op(Warehouse.open(spark, path))

    job.__name__ = job.__qualname__ = name
    job.__doc__ = op.__doc__
    return job


# Staging, marts, business queries and dashboard datasets.
calendar_dim_date = _over_warehouse(lambda wh: wh.calendar, "calendar_dim_date")
stg_port_calls = _over_warehouse(staging.stg_port_calls, "stg_port_calls")
stg_cargo_movements = _over_warehouse(staging.stg_cargo_movements, "stg_cargo_movements")
mart_port_monthly_throughput = _over_warehouse(marts.mart_port_monthly_throughput, "mart_port_monthly_throughput")
mart_port_throughput = _over_warehouse(marts.mart_port_throughput, "mart_port_throughput")
mart_terminal_performance = _over_warehouse(marts.mart_terminal_performance, "mart_terminal_performance")
mart_vessel_dwell_analysis = _over_warehouse(marts.mart_vessel_dwell_analysis, "mart_vessel_dwell_analysis")
mart_cargo_by_route_and_direction = _over_warehouse(
    marts.mart_cargo_by_route_and_direction, "mart_cargo_by_route_and_direction")
mart_carrier_market_share = _over_warehouse(marts.mart_carrier_market_share, "mart_carrier_market_share")
mart_port_comparison_annual = _over_warehouse(marts.mart_port_comparison_annual, "mart_port_comparison_annual")
mart_vessel_performance = _over_warehouse(marts.mart_vessel_performance, "mart_vessel_performance")
mart_route_analysis = _over_warehouse(marts.mart_route_analysis, "mart_route_analysis")

annual_throughput = _over_warehouse(analysis.annual_throughput, "annual_throughput")
terminal_efficiency_rank = _over_warehouse(analysis.terminal_efficiency_rank, "terminal_efficiency_rank")
dwell_by_size_and_alliance = _over_warehouse(analysis.dwell_by_size_and_alliance, "dwell_by_size_and_alliance")
top_congested_routes = _over_warehouse(analysis.top_congested_routes, "top_congested_routes")
seasonality_index = _over_warehouse(analysis.seasonality_index, "seasonality_index")
carrier_share_for_year = _over_warehouse(analysis.carrier_share_for_year, "carrier_share_for_year")
trade_balance = _over_warehouse(analysis.trade_balance, "trade_balance")

kpi_cards = _over_warehouse(dashboards.kpi_cards, "kpi_cards")
annual_teu_by_port = _over_warehouse(dashboards.annual_teu_by_port, "annual_teu_by_port")
monthly_teu_trend = _over_warehouse(dashboards.monthly_teu_trend, "monthly_teu_trend")
capacity_gauge = _over_warehouse(dashboards.capacity_gauge, "capacity_gauge")
delay_heatmap = _over_warehouse(dashboards.delay_heatmap, "delay_heatmap")
teu_by_direction = _over_warehouse(dashboards.teu_by_direction, "teu_by_direction")
top_routes_by_teu = _over_warehouse(dashboards.top_routes_by_teu, "top_routes_by_teu")
cargo_mix = _over_warehouse(dashboards.cargo_mix, "cargo_mix")
value_vs_weight = _over_warehouse(dashboards.value_vs_weight, "value_vs_weight")
hazardous_trend = _over_warehouse(dashboards.hazardous_trend, "hazardous_trend")
latest_year_share = _over_warehouse(dashboards.latest_year_share, "latest_year_share")
alliance_share = _over_warehouse(dashboards.alliance_share, "alliance_share")
carrier_dwell = _over_warehouse(dashboards.carrier_dwell, "carrier_dwell")
carrier_delay_rate = _over_warehouse(dashboards.carrier_delay_rate, "carrier_delay_rate")
carrier_share_trend = _over_warehouse(dashboards.carrier_share_trend, "carrier_share_trend")
size_class_teu = _over_warehouse(dashboards.size_class_teu, "size_class_teu")
slowest_calls = _over_warehouse(dashboards.slowest_calls, "slowest_calls")
apply_slicers = _over_warehouse(dashboards.apply_slicers, "apply_slicers")


berth_peaks = _over_warehouse(voyages.berth_peaks, "berth_peaks")
berth_utilisation = _over_warehouse(voyages.berth_utilisation, "berth_utilisation")
carrier_on_time_trend = _over_warehouse(voyages.carrier_on_time_trend, "carrier_on_time_trend")
voyage_legs = _over_warehouse(voyages.voyage_legs, "voyage_legs")

#: Market share against service, per carrier and year; means are rounded half away from zero.
SHARE_AND_SERVICE = """
WITH share AS (
    SELECT carrier_name, year, coalesce(sum(carrier_teu), 0) AS carrier_teu
    FROM mart_carrier_market_share GROUP BY carrier_name, year
), service AS (
    SELECT carrier_name, year(arrival_datetime) AS year, count(*) AS calls,
           count_if(is_delayed = 1) AS delayed_calls, count(turnaround_hours) AS timed,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS hundredths
    FROM mart_vessel_dwell_analysis GROUP BY carrier_name, year(arrival_datetime)
)
SELECT carrier_name, year, carrier_teu, coalesce(calls, 0) AS calls, coalesce(delayed_calls, 0) AS delayed_calls,
       CAST(CASE WHEN timed > 0 THEN CAST(sign(hundredths) AS INT) * ((2 * abs(hundredths) + timed) div (2 * timed)) END
            * 0.01 AS DECIMAL(10, 2)) AS avg_turnaround_hours
FROM share LEFT JOIN service USING (carrier_name, year)
"""


def sql_over_views(spark: SparkSession, path: str, question: str = SHARE_AND_SERVICE) -> DataFrame:
    """The answer to an SQL question over the tables, staging and marts, all known by their names."""
    Warehouse.open(spark, path).register_views()
    return spark.sql(question)


def turnaround_percentiles_approx(spark: SparkSession, path: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile turnaround per port and month (Greenwald-Khanna sketch).

    ``percentile_approx`` merges per-task sketches, so no group is ever sorted in one place; with
    accuracy 10,000 the rank error is at most n / 10,000.
    """
    calls = Warehouse.open(spark, path).fact_port_calls.where(F.col("turnaround_hours").isNotNull())
    hours = F.col("turnaround_hours").cast("double")
    return calls.groupBy("port_key", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("p"),
    ).select("port_key", "year", "month", "n", F.col("p")[0].alias("p50_turnaround_hours"),
             F.col("p")[1].alias("p90_turnaround_hours"))


# Data quality.
def _tables(wh: Warehouse, names: list[str]) -> dict[str, DataFrame]:
    return {n: wh.table(n) for n in names}


def check_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row-rule violation of calls, cargo and yard blocks as (table, key, rule)."""
    wh = Warehouse.open(spark, path)
    return quality.check_rows(_tables(wh, ["fact_port_calls", "fact_cargo_movements", "ops_yard_block"]))


UNIQUE_CHECKED = ["dim_port", "dim_terminal", "dim_vessel", "dim_carrier", "dim_route", "dim_cargo_type",
                  "ops_yard_block", "fact_port_calls", "fact_cargo_movements", "dim_ship_size_class"]
FK_CHECKED = ["dim_port", "dim_terminal", "dim_vessel", "dim_carrier", "dim_route", "dim_ship_size_class",
              "dim_cargo_type", "ops_yard_block", "fact_port_calls", "fact_cargo_movements"]


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Primary, natural and composite key values occurring more than once."""
    return quality.check_unique(_tables(Warehouse.open(spark, path), UNIQUE_CHECKED))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose reference keys have no parent row."""
    return quality.check_foreign_keys(_tables(Warehouse.open(spark, path), FK_CHECKED))


def weight_per_teu_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Cargo batches outside 8 to 25 tonnes per TEU."""
    return quality.weight_per_teu_outliers(Warehouse.open(spark, path).fact_cargo_movements)


def call_duration_reconcile(spark: SparkSession, path: str) -> DataFrame:
    """Calls whose stored durations disagree with their timestamps."""
    return quality.call_duration_reconcile(Warehouse.open(spark, path).fact_port_calls)


def propagate_key_changes(spark: SparkSession, path: str) -> DataFrame:
    """Yard blocks and gate-in commands after renumbering every terminal, with moves and events whose
    call is absent from the call fact pointing at no call.

    The change set is derived from the data: each terminal key k becomes 1000 + k (as a terminal
    re-keying would). Output: source table, row key, column, old and new value, for every child
    value that changed.
    """
    wh = Warehouse.open(spark, path)
    changes = wh.dim_terminal.select(F.col("terminal_key").alias("old_key"),
                                     (F.col("terminal_key") + 1000).alias("new_key"))
    blocks = quality.propagate_key_changes(wh.ops_yard_block, changes, "terminal_key")
    cmds = wh.yard_commands.dropDuplicates(["seq"])
    gates = cmds.where(F.col("kind") == yard.GATE_IN)
    gates_after = quality.propagate_key_changes(gates, changes, "terminal_key")
    linked = cmds.where(F.col("kind").isin(yard.MOVE, yard.EVENT) & F.col("port_call_id").isNotNull())
    unlinked = quality.null_deleted_references(linked, wh.fact_port_calls, "port_call_id", "port_call_id")

    def diff(before: DataFrame, after: DataFrame, table: str, key: str, col: str) -> DataFrame:
        return before.select(key, F.col(col).alias("old_value")).join(
            after.select(key, F.col(col).alias("new_value")), key
        ).where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"), F.lit(col).alias("column_name"),
            F.col("old_value").cast("bigint").alias("old_value"), F.col("new_value").cast("bigint").alias("new_value"),
        )

    return (
        diff(wh.ops_yard_block, blocks, "ops_yard_block", "yard_block_id", "terminal_key")
        .unionByName(diff(gates, gates_after, "yard_commands", "seq", "terminal_key"))
        .unionByName(diff(linked, unlinked, "yard_commands", "seq", "port_call_id"))
    )


# Container yard.
def validated_commands(wh: Warehouse, commands: DataFrame | None = None) -> DataFrame:
    cmds = commands if commands is not None else wh.yard_commands
    return yard.validate(cmds, wh.dim_port, wh.dim_terminal, wh.dim_carrier, wh.fact_port_calls)


def validate_commands(spark: SparkSession, path: str) -> DataFrame:
    """Each invalid yard command with every request rule it breaks."""
    return yard.command_reasons(validated_commands(Warehouse.open(spark, path)))


def folded_commands(wh: Warehouse, commands: DataFrame | None = None) -> DataFrame:
    """Validated commands annotated by the fold; bucket widths come from a scan of the raw seq column."""
    cmds = commands if commands is not None else wh.yard_commands
    return yard.fold(validated_commands(wh, cmds), width=ordering.bucket_width(cmds, "seq"))


def _folded(spark: SparkSession, path: str) -> DataFrame:
    return folded_commands(Warehouse.open(spark, path))


def container_state(spark: SparkSession, path: str) -> DataFrame:
    """The container master folded from the whole command log."""
    return yard.container_state(validated_commands(Warehouse.open(spark, path)))


def container_state_as_of(spark: SparkSession, path: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The container master as it stood at ``as_of``, from the commands received before it."""
    wh = Warehouse.open(spark, path)
    return yard.container_state(validated_commands(wh, wh.yard_commands.where(F.col("received_at") < F.lit(as_of))))


def _stays(op: Callable[[DataFrame, int], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse.open(spark, path)
    width = ordering.bucket_width(wh.yard_commands, "seq")
    return op(yard.fold(validated_commands(wh), width=width), width)


def block_dwell_times(spark: SparkSession, path: str) -> DataFrame:
    """Time each container spent in each yard block."""
    return _stays(yard_stays.block_dwell_times, spark, path)


def container_dwell_days(spark: SparkSession, path: str) -> DataFrame:
    """Days containers stay from gate-in to departure, per terminal and month."""
    return _stays(yard_stays.container_dwell_days, spark, path)


def call_yard_reconcile(spark: SparkSession, path: str) -> DataFrame:
    """Each call's cargo records compared with the containers the yard handled for it."""
    wh = Warehouse.open(spark, path)
    start = wh.yard_commands.agg(F.min("received_at").alias("first_received"))
    return yard_stays.call_yard_reconcile(wh.fact_port_calls, wh.fact_cargo_movements,
                                          yard.event_log(folded_commands(wh)), start)


def container_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The audit row of every accepted command."""
    return yard.event_log(_folded(spark, path))


def rejected_commands(spark: SparkSession, path: str) -> DataFrame:
    """Commands refused, with their reasons."""
    return yard.rejected(_folded(spark, path))


def gate_in_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Gate-in commands applied alone; they name no calls, so the call fact isn't read."""
    wh = Warehouse.open(spark, path)
    gates = wh.yard_commands.where(F.col("kind") == yard.GATE_IN)
    return yard.gate_in_upsert(yard.validate(gates, wh.dim_port, wh.dim_terminal, wh.dim_carrier))


def move_containers(spark: SparkSession, path: str) -> DataFrame:
    """Accepted moves with the position left and taken."""
    return yard.moves(_folded(spark, path)).drop("move_time")


def record_events(spark: SparkSession, path: str) -> DataFrame:
    """Accepted lifecycle events with the status each sets."""
    return yard.events(_folded(spark, path))


def lookup_containers(spark: SparkSession, path: str) -> DataFrame:
    """Master rows for the container numbers named by event commands (upper-cased, not trimmed)."""
    wh = Warehouse.open(spark, path)
    requests = wh.yard_commands.where(F.col("kind") == yard.EVENT).select("container_number")
    state = yard.container_state(validated_commands(wh))
    return yard.lookup_containers(state, requests).select(
        "container_number", "status", "terminal_key", "current_block", "created_at"
    )


def event_history(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """The newest ``limit`` audit events per container."""
    return yard.event_history(yard.event_log(_folded(spark, path)), limit)


def yard_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Occupancy of every active block from the current master."""
    wh = Warehouse.open(spark, path)
    return yard.yard_occupancy(wh.ops_yard_block, yard.container_state(validated_commands(wh)))


def placement_violations(spark: SparkSession, path: str) -> DataFrame:
    """Containers placed in the wrong block type, outside the grid or in an unknown block."""
    wh = Warehouse.open(spark, path)
    return yard.placement_violations(yard.container_state(validated_commands(wh)), wh.ops_yard_block)


def distinct_containers_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct containers handled per terminal and day."""
    return yard.distinct_containers_approx(yard.event_log(_folded(spark, path)))


def daily_yard_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """End-of-day occupancy of every active block for each day of the log."""
    wh = Warehouse.open(spark, path)
    return yard_history.daily_yard_occupancy(wh.yard_commands, validated_commands(wh), wh.ops_yard_block)


def reserve_maintenance(spark: SparkSession, path: str) -> DataFrame:
    """Maintenance requests accepted as active reservations with ids in request order."""
    wh = Warehouse.open(spark, path)
    return maintenance.reserve_maintenance(wh.maintenance_requests, wh.dim_terminal)


def assign_surrogate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Maintenance ids of accepted requests: 1, 2, 3 ... in request order."""
    return reserve_maintenance(spark, path).select("request_seq", "maintenance_id")


def active_maintenance(spark: SparkSession, path: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reservations active at ``as_of``."""
    return maintenance.active_maintenance(reserve_maintenance(spark, path), as_of)


def block_closures(spark: SparkSession, path: str) -> DataFrame:
    """The continuous periods for which each yard block is closed by maintenance."""
    return maintenance.block_closures(reserve_maintenance(spark, path))


def maintenance_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Accepted moves into blocks under an active reservation."""
    wh = Warehouse.open(spark, path)
    moved = yard.moves(folded_commands(wh))
    reserved = maintenance.reserve_maintenance(wh.maintenance_requests, wh.dim_terminal)
    return maintenance.maintenance_conflicts(moved, reserved, *yard_history.day_range(wh.yard_commands).first())
