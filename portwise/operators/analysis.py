"""The seven business queries, each a small DataFrame over one mart.

Marts are aggregates bounded by the dimensions (ports × carriers × years and the like), so the
windows and sorts here run on small inputs. The unweighted means of already rounded figures are
deliberate: they are the business definitions of these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import div_round, mean, pct
from ..sources.warehouse import Warehouse


def annual_throughput(wh: Warehouse) -> DataFrame:
    """Annual port throughput in thousands of TEU, million tonnes and billion dollars."""
    m = wh.mart("mart_port_comparison_annual")
    return m.select(
        "port_name", "year", "total_calls", "total_teu",
        div_round(F.col("total_teu"), F.lit(1000), 1, precision=12).alias("total_teu_k"),
        div_round(F.col("total_weight_tonnes"), F.lit(1_000_000), 2, num_scale=2, precision=12).alias("total_weight_mt"),
        div_round(F.col("total_cargo_value_usd"), F.lit(1_000_000_000), 2, precision=12).alias("total_value_bln_usd"),
        "delay_rate_pct", "avg_turnaround_hours",
    ).orderBy("year", F.desc("total_teu"), "port_name")


def terminal_efficiency_rank(wh: Warehouse) -> DataFrame:
    """Terminals ranked within their port by the unrounded mean of quarterly turnaround."""
    m = wh.mart("mart_terminal_performance")
    turnaround = F.col("avg_turnaround_hours")
    grouped = m.groupBy("port_name", "terminal_name", "terminal_type", "crane_count").agg(
        F.sum("total_calls").cast("bigint").alias("total_calls"),
        mean(turnaround, 1, value_scale=2).alias("avg_turnaround_hours"),
        mean(F.col("avg_waiting_hours"), 1, value_scale=2).alias("avg_waiting_hours"),
        mean(F.col("avg_berth_hours"), 1, value_scale=2).alias("avg_berth_hours"),
        mean(F.col("crane_moves_per_crane_per_hour"), 2, value_scale=2).alias("avg_crane_productivity"),
        mean(F.col("delay_rate_pct"), 1, value_scale=1, precision=6).alias("avg_delay_rate_pct"),
        # Exact mean for ranking: 13 fractional digits separate any two distinct means of quarters.
        (F.sum(turnaround).cast("decimal(20,2)") / F.count(turnaround).cast("decimal(10,0)")).alias("rank_key"),
    )
    by_port = Window.partitionBy("port_name").orderBy(F.asc_nulls_last("rank_key"))
    return grouped.select(
        "port_name", "terminal_name", "terminal_type", "crane_count", "total_calls", "avg_turnaround_hours",
        "avg_waiting_hours", "avg_berth_hours", "avg_crane_productivity", "avg_delay_rate_pct",
        F.rank().over(by_port).alias("efficiency_rank"),
    ).orderBy("port_name", "efficiency_rank", "terminal_name")


def dwell_by_size_and_alliance(wh: Warehouse) -> DataFrame:
    """Dwell, waiting and delay by ship size class and alliance over the vessel performance mart."""
    m = wh.mart("mart_vessel_performance")
    return m.groupBy("ship_size_class", "alliance").agg(
        F.sum("total_calls").cast("bigint").alias("total_calls"),
        F.count(F.lit(1)).alias("mart_rows"),
        mean(F.col("avg_berth_hours"), 1, value_scale=2).alias("avg_berth_hours"),
        mean(F.col("avg_turnaround_hours"), 1, value_scale=2).alias("avg_turnaround_hours"),
        mean(F.col("avg_waiting_hours"), 1, value_scale=2).alias("avg_waiting_hours"),
        mean(F.col("delay_rate_pct"), 1, value_scale=1, precision=7).alias("avg_delay_rate_pct"),
        mean(F.col("avg_teu_per_call"), 0, value_scale=0, precision=12).alias("avg_teu_per_call"),
    ).orderBy("ship_size_class", "alliance")


def top_congested_routes(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k port and route pairs with the highest mean congestion index."""
    m = wh.mart("mart_route_analysis")
    grouped = m.groupBy("port_name", "route_name", "trade_lane").agg(
        F.sum("movement_count").cast("bigint").alias("total_movements"),
        F.sum("total_teu").cast("bigint").alias("total_teu"),
        mean(F.col("avg_waiting_hours"), 1, value_scale=2).alias("avg_waiting_hours"),
        mean(F.col("avg_turnaround_hours"), 1, value_scale=2).alias("avg_turnaround_hours"),
        mean(F.col("delay_rate_pct"), 1, value_scale=1, precision=7).alias("avg_delay_rate_pct"),
        mean(F.col("congestion_index_pct"), 2, value_scale=2).alias("avg_congestion_index"),
    )
    return grouped.orderBy(
        F.desc_nulls_last("avg_congestion_index"), "port_name", "route_name", "trade_lane"
    ).limit(k)


def seasonality_index(wh: Warehouse) -> DataFrame:
    """Each active month's TEU as a percentage of its port-year's mean monthly TEU."""
    m = wh.mart("mart_port_monthly_throughput").where(F.col("total_port_calls") > 0)
    port_year = Window.partitionBy("port_name", "year")
    teu = F.col("total_teu")
    return m.select(
        "port_name", "year", "month", "month_name", "quarter", "total_teu",
        F.col("total_port_calls").alias("total_calls"),
        # 100 · teu / (sum / n) = 100 · teu · n / sum, exact.
        pct(teu * F.count(F.lit(1)).over(port_year), F.sum(teu).over(port_year), 1).alias("seasonality_index"),
    ).orderBy("port_name", "year", "month")


def carrier_share_for_year(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Carrier market shares per port for one year."""
    m = wh.mart("mart_carrier_market_share")
    return m.where(F.col("year") == year).select(
        "port_name", "carrier_name", "alliance", "carrier_teu", "carrier_calls", "teu_share_pct", "call_share_pct"
    ).orderBy("port_name", F.desc("teu_share_pct"), "carrier_name")


def trade_balance(wh: Warehouse) -> DataFrame:
    """Annual import, export and transshipment TEU per port over months with calls."""
    m = wh.mart("mart_port_monthly_throughput").where(F.col("total_port_calls") > 0)
    grouped = m.groupBy("port_name", "year").agg(
        F.sum("import_teu").cast("bigint").alias("annual_import_teu"),
        F.sum("export_teu").cast("bigint").alias("annual_export_teu"),
        F.sum("transshipment_teu").cast("bigint").alias("annual_transshipment_teu"),
    )
    return grouped.select(
        "*",
        div_round(F.col("annual_import_teu"), F.col("annual_export_teu"), 2, precision=12).alias("import_export_ratio"),
    ).orderBy("port_name", "year")


BUSINESS_QUERIES = {
    "annual_throughput": annual_throughput,
    "terminal_efficiency_rank": terminal_efficiency_rank,
    "dwell_by_size_and_alliance": dwell_by_size_and_alliance,
    "top_congested_routes": top_congested_routes,
    "seasonality_index": seasonality_index,
    "carrier_share_for_year": carrier_share_for_year,
    "trade_balance": trade_balance,
}
