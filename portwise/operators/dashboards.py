"""The datasets behind the dashboard visuals.

Rates are recomputed from sums and counts rather than averaged from rounded mart figures. Most
datasets are small group-bys over a mart; the headline cards and the heatmap read the facts with
one aggregation each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import mean, pct
from ..sources.warehouse import Warehouse


def _month_index(year, month):
    return year * 12 + month - 1


def kpi_cards(wh: Warehouse) -> DataFrame:
    """Total TEU, calls, delay rate and mean turnaround over the whole warehouse."""
    return _kpis(wh.fact_port_calls, wh.fact_cargo_movements)


def _kpis(calls: DataFrame, cargo: DataFrame) -> DataFrame:
    """One aggregate over both facts stacked (calls flagged, cargo contributing TEU only)."""
    stacked = calls.select(
        F.lit(True).alias("is_call"), (F.col("is_delayed") == 1).alias("delayed"), "turnaround_hours",
        F.lit(None).cast("int").alias("teu_count"),
    ).unionByName(cargo.select(
        F.lit(False).alias("is_call"), F.lit(None).cast("boolean").alias("delayed"),
        F.lit(None).cast("decimal(8,2)").alias("turnaround_hours"), "teu_count",
    ))
    totals = stacked.agg(
        F.coalesce(F.sum("teu_count"), F.lit(0)).cast("bigint").alias("total_teu"),
        F.count_if(F.col("is_call")).alias("total_calls"),
        F.count_if(F.col("delayed")).alias("delayed"),
        mean(F.col("turnaround_hours"), 2).alias("avg_turnaround_hours"),
    )
    return totals.select(
        "total_teu",
        "total_calls",
        pct(F.col("delayed"), F.col("total_calls"), 1, precision=5).alias("delay_rate_pct"),
        "avg_turnaround_hours",
    )


def annual_teu_by_port(wh: Warehouse) -> DataFrame:
    return wh.mart("mart_port_comparison_annual").select("port_name", "year", "total_teu").orderBy("port_name", "year")


def monthly_teu_trend(wh: Warehouse) -> DataFrame:
    m = wh.mart("mart_port_monthly_throughput")
    return (
        m.groupBy("year", "month", "month_name")
        .agg(F.coalesce(F.sum("total_teu"), F.lit(0)).cast("bigint").alias("total_teu"))
        .select("year", "month", "month_name", "total_teu")
        .orderBy("year", "month")
    )


def capacity_gauge(wh: Warehouse) -> DataFrame:
    return (
        wh.mart("mart_port_comparison_annual")
        .select("port_name", "year", "total_teu", "capacity_utilisation_pct")
        .orderBy("port_name", "year")
    )


def delay_heatmap(wh: Warehouse) -> DataFrame:
    """Port × calendar month delay rate, all years together; one conditional aggregate per month."""
    calls = wh.fact_port_calls
    month, delayed = F.col("month"), F.col("is_delayed") == 1
    by_port = calls.groupBy("port_key").agg(
        *[
            pct(F.count_if(delayed & (month == m)), F.count_if(month == m), 1, precision=5).alias(f"m{m:02d}")
            for m in range(1, 13)
        ]
    )
    return (
        wh.dim_port.select("port_key", "port_name")
        .join(by_port, "port_key", "left")
        .select("port_name", *[f"m{m:02d}" for m in range(1, 13)])
        .orderBy("port_name")
    )


def _cargo_mart(wh: Warehouse) -> DataFrame:
    return wh.mart("mart_cargo_by_route_and_direction")


def _teu_sum():
    return F.coalesce(F.sum("total_teu"), F.lit(0)).cast("bigint").alias("total_teu")


def teu_by_direction(wh: Warehouse) -> DataFrame:
    return (
        _cargo_mart(wh)
        .groupBy("direction_name")
        .agg(_teu_sum(), F.sum("movement_count").cast("bigint").alias("movement_count"))
        .orderBy("direction_name")
    )


def top_routes_by_teu(wh: Warehouse, k: int = 10) -> DataFrame:
    routes = (
        _cargo_mart(wh)
        .groupBy("route_name", "trade_lane")
        .agg(F.sum(F.coalesce(F.col("total_teu"), F.lit(0))).cast("bigint").alias("total_teu"))
    )
    top = routes.orderBy(F.desc("total_teu"), "route_name").limit(k)
    return top.select(
        "*", F.row_number().over(Window.orderBy(F.desc("total_teu"), "route_name")).alias("rank_by_teu")
    ).orderBy("rank_by_teu")


def cargo_mix(wh: Warehouse) -> DataFrame:
    return (
        _cargo_mart(wh)
        .groupBy("port_name", "cargo_category")
        .agg(_teu_sum(), F.sum("movement_count").cast("bigint").alias("movement_count"))
        .orderBy("port_name", "cargo_category")
    )


def value_vs_weight(wh: Warehouse) -> DataFrame:
    return (
        _cargo_mart(wh)
        .groupBy("port_name")
        .agg(
            F.sum("total_weight_tonnes").cast("decimal(28,2)").alias("total_weight_tonnes"),
            F.sum("total_value_usd").cast("decimal(30,2)").alias("total_value_usd"),
            F.sum("movement_count").cast("bigint").alias("movement_count"),
        )
        .orderBy("port_name")
    )


def hazardous_trend(wh: Warehouse) -> DataFrame:
    return (
        _cargo_mart(wh)
        .groupBy("port_name", "year", "quarter")
        .agg(
            F.coalesce(F.sum("hazardous_movement_count"), F.lit(0)).cast("bigint").alias("hazardous_movements"),
            F.sum("movement_count").cast("bigint").alias("movement_count"),
        )
        .orderBy("port_name", "year", "quarter")
    )


def latest_year_share(wh: Warehouse) -> DataFrame:
    """Each carrier's TEU share across all ports in the latest year of the market-share mart."""
    m = wh.mart("mart_carrier_market_share")
    latest = m.agg(F.max("year").alias("year"))
    per_carrier = (
        m.join(latest, "year")
        .groupBy("year", "carrier_name", "alliance")
        .agg(F.sum("carrier_teu").cast("bigint").alias("carrier_teu"))
    )
    year_total = F.sum("carrier_teu").over(Window.partitionBy("year"))
    return per_carrier.select(
        "year", "carrier_name", "alliance", "carrier_teu",
        pct(F.col("carrier_teu"), year_total, 2, precision=7).alias("teu_share_pct"),
    ).orderBy(F.desc("carrier_teu"), "carrier_name")


def alliance_share(wh: Warehouse) -> DataFrame:
    m = wh.mart("mart_carrier_market_share")
    per_alliance = m.groupBy("alliance").agg(F.sum("carrier_teu").cast("bigint").alias("alliance_teu"))
    # A handful of alliance rows: the total over them is a window over the whole (tiny) result.
    all_teu = F.sum("alliance_teu").over(Window.partitionBy())
    return per_alliance.select(
        "alliance", "alliance_teu", pct(F.col("alliance_teu"), all_teu, 2, precision=7).alias("teu_share_pct")
    ).orderBy("alliance")


def carrier_dwell(wh: Warehouse) -> DataFrame:
    return (
        wh.mart("mart_vessel_dwell_analysis")
        .groupBy("carrier_name")
        .agg(F.count(F.lit(1)).alias("calls"), mean(F.col("turnaround_hours"), 2).alias("avg_turnaround_hours"))
        .orderBy("carrier_name")
    )


def carrier_delay_rate(wh: Warehouse) -> DataFrame:
    return (
        wh.mart("mart_vessel_dwell_analysis")
        .groupBy("carrier_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            mean(F.col("is_delayed"), 4, value_scale=0, precision=8).alias("avg_delay_flag"),
        )
        .orderBy(F.desc("avg_delay_flag"), "carrier_name")
    )


def carrier_share_trend(wh: Warehouse, k: int = 5) -> DataFrame:
    """Yearly TEU share and its change in points for the k carriers with the most TEU overall."""
    m = wh.mart("mart_carrier_market_share")
    per_year = m.groupBy("carrier_name", "year").agg(F.sum("carrier_teu").cast("bigint").alias("carrier_teu"))
    year_total = F.sum("carrier_teu").over(Window.partitionBy("year"))
    shares = per_year.select("*", pct(F.col("carrier_teu"), year_total, 2, precision=7).alias("teu_share_pct"))
    top = (
        per_year.groupBy("carrier_name")
        .agg(F.sum("carrier_teu").alias("all_teu"))
        .orderBy(F.desc_nulls_last("all_teu"), "carrier_name")
        .limit(k)
        .select("carrier_name")
    )
    current = shares.join(top, "carrier_name", "left_semi")
    previous = shares.select(
        "carrier_name", (F.col("year") + 1).alias("year"), F.col("teu_share_pct").alias("previous_share")
    )
    return (
        current.join(previous, ["carrier_name", "year"], "left")
        .select(
            "carrier_name", "year", "carrier_teu", "teu_share_pct",
            (F.col("teu_share_pct") - F.col("previous_share")).cast("decimal(7,2)").alias("share_change_pp"),
        )
        .orderBy("carrier_name", "year")
    )


def size_class_teu(wh: Warehouse) -> DataFrame:
    return (
        wh.mart("mart_vessel_performance")
        .groupBy("carrier_name", "ship_size_class")
        .agg(F.sum("total_teu").cast("bigint").alias("total_teu"), F.sum("total_calls").cast("bigint").alias("total_calls"))
        .orderBy("carrier_name", "ship_size_class")
    )


def slowest_calls(wh: Warehouse, n: int = 20) -> DataFrame:
    """The n calls with the longest turnaround (a top-n, planned as TakeOrderedAndProject)."""
    order = [F.desc("turnaround_hours"), F.asc("port_call_id")]
    top = (
        wh.mart("mart_vessel_dwell_analysis")
        .where(F.col("turnaround_hours").isNotNull())
        .select("port_call_id", "port_name", "terminal_name", "vessel_name", "carrier_name", "arrival_datetime",
                "turnaround_hours")
        .orderBy(*order)
        .limit(n)
    )
    return top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank_by_turnaround")).orderBy(
        "rank_by_turnaround"
    )


def slice_facts(
    wh: Warehouse,
    port_keys: list[int] | None = None,
    years: list[int] | None = None,
    quarters: list[int] | None = None,
    last_months: int | None = None,
    cargo_categories: list[str] | None = None,
    direction_keys: list[int] | None = None,
    alliances: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, tuple[int, int] | None]:
    """Calls and cargo under dashboard slicers, plus the (first, last) month index they cover.

    The month window is the last ``last_months`` months ending with the latest call month. Port,
    year, quarter and month slicers are plain filters pushed to the scan; category, direction and alliance slice cargo (and alliance also calls) through semi-joins
    with the small dimensions.
    """
    calls, cargo = wh.fact_port_calls, wh.fact_cargo_movements
    if cargo_categories is not None:
        types = wh.dim_cargo_type.where(F.col("cargo_category").isin(cargo_categories)).select("cargo_type_key")
        cargo = cargo.join(types, "cargo_type_key", "left_semi")
    if direction_keys is not None:
        cargo = cargo.where(F.col("direction_key").isin(direction_keys))
    if alliances is not None:
        members = wh.dim_carrier.where(F.col("alliance").isin(alliances)).select("carrier_key")
        calls = calls.join(members, "carrier_key", "left_semi")
        cargo = cargo.join(members, "carrier_key", "left_semi")
    cargo_year = F.expr("date_key div 10000")
    cargo_month = F.expr("(date_key div 100) % 100")
    if port_keys is not None:
        calls = calls.where(F.col("port_key").isin(port_keys))
        cargo = cargo.where(F.col("port_key").isin(port_keys))
    if years is not None:
        calls = calls.where(F.col("year").isin(years))
        cargo = cargo.where(cargo_year.isin(years))
    if quarters is not None:
        calls = calls.where(F.expr("(month - 1) div 3 + 1").isin(quarters))
        cargo = cargo.where(F.expr("(((date_key div 100) % 100) - 1) div 3 + 1").isin(quarters))
    window = None
    if last_months is not None:
        # The latest month is one scalar; filtering on it as a literal lets the scan prune by it.
        last = wh.fact_port_calls.agg(F.max(_month_index(F.col("year"), F.col("month")))).first()[0]
        if last is None:  # no calls, so no months
            return calls, cargo.limit(0), None
        first = last - (last_months - 1)
        calls = calls.where(_month_index(F.col("year"), F.col("month")).between(first, last))
        cargo = cargo.where(_month_index(cargo_year, cargo_month).between(first, last))
        window = (first, last)
    return calls, cargo, window


def _month_label(idx: int | None) -> str | None:
    return None if idx is None else f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def apply_slicers(wh: Warehouse, port_key: int = 1, last_months: int = 12, **slicers) -> DataFrame:
    """Headline figures for one port over the last ``last_months`` months of data (further slicers:
    see :func:`slice_facts`). Without any call the months are NULL."""
    calls, cargo, months = slice_facts(wh, port_keys=[port_key], last_months=last_months, **slicers)
    first, last = months or (None, None)
    return _kpis(calls, cargo).select(
        F.lit(_month_label(first)).cast("string").alias("first_month"),
        F.lit(_month_label(last)).cast("string").alias("last_month"),
        "total_teu", "total_calls", "delay_rate_pct", "avg_turnaround_hours",
    )


DATASETS = {
    "kpi_cards": kpi_cards,
    "annual_teu_by_port": annual_teu_by_port,
    "monthly_teu_trend": monthly_teu_trend,
    "capacity_gauge": capacity_gauge,
    "delay_heatmap": delay_heatmap,
    "teu_by_direction": teu_by_direction,
    "top_routes_by_teu": top_routes_by_teu,
    "cargo_mix": cargo_mix,
    "value_vs_weight": value_vs_weight,
    "hazardous_trend": hazardous_trend,
    "latest_year_share": latest_year_share,
    "alliance_share": alliance_share,
    "carrier_dwell": carrier_dwell,
    "carrier_delay_rate": carrier_delay_rate,
    "carrier_share_trend": carrier_share_trend,
    "size_class_teu": size_class_teu,
    "slowest_calls": slowest_calls,
}
