"""DataFrame operators: staging, marts, business queries, dashboards, quality checks and the yard."""

from __future__ import annotations

import re
from importlib import resources

# Queries that have independently written DuckDB SQL beside their code, as a cross-check.
REFERENCE_SQL = (
    "mart_port_comparison_annual",
    "mart_port_monthly_throughput",
    "mart_route_analysis",
    "mart_terminal_performance",
    "mart_vessel_performance",
    "mart_carrier_market_share",
    "trade_balance",
    "seasonality_index",
    "carrier_dwell",
    "carrier_delay_rate",
    "mart_cargo_by_route_and_direction",
    "annual_throughput",
    "apply_slicers",
    "container_state",
    "rejected_commands",
    "yard_occupancy",
    "container_event_log",
    "move_containers",
    "record_events",
    "gate_in_upsert",
    "reserve_maintenance",
    "assign_surrogate_keys",
    "active_maintenance",
    "maintenance_conflicts",
    "teu_by_direction",
    "cargo_mix",
    "value_vs_weight",
    "hazardous_trend",
    "top_routes_by_teu",
    "annual_teu_by_port",
    "capacity_gauge",
    "monthly_teu_trend",
    "alliance_share",
    "latest_year_share",
    "carrier_share_for_year",
    "size_class_teu",
    "dwell_by_size_and_alliance",
    "terminal_efficiency_rank",
    "top_congested_routes",
    "slowest_calls",
    "check_unique",
    "check_foreign_keys",
    "placement_violations",
    "lookup_containers",
    "event_history",
    "call_duration_reconcile",
    "mart_port_throughput",
    "carrier_share_trend",
    "write_partitioned_facts",
    "yard_batch_apply",
    "analysis_report",
    "dashboard_refresh",
    "materialise_marts",
    "calendar_dim_date",
    "mart_vessel_dwell_analysis",
    "stg_port_calls",
    "stg_cargo_movements",
    "warehouse_full_load",
    "daily_yard_occupancy",
    "csv_export",
    "incremental_container_state",
    "kpi_cards",
    "delay_heatmap",
    "weight_per_teu_outliers",
    "check_rows",
    "validate_commands",
    "container_state_as_of",
    "block_dwell_times",
    "container_dwell_days",
    "call_yard_reconcile",
    "berth_utilisation",
    "carrier_on_time_trend",
    "voyage_legs",
    "sql_over_views",
    "stack_check",
    "block_closures",
    "berth_peaks",
    "stream_delay_alerts",
    "stream_overstay_alerts",
    "repair_call_durations",
)


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns, over tables registered under their names.

    ``{other}`` in a file stands for the SQL of query ``other``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda other: f"({reference_sql(other[1])})", text)
