"""The nine marts.

Central rule: each fact is aggregated on its own, on integer keys, and only the small aggregates
are joined. Joining the facts first would weight call averages by the number of cargo rows (and
shuffle the whole cargo fact by call). Labels from the dimensions are attached to the aggregates,
never to the raw facts, unless a mart groups by the labels themselves.

All counts are sums of a column ``n`` that is 1 for a fact row. So the marts can be computed from stored
sums of facts as well: tables with the facts' columns, where one row stands for ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.calendar import calendar_months
from ..functions.exact import div_round, mean, pct, round_half
from ..sources.warehouse import Warehouse

DEC2 = "decimal(10,2)"


def _year_of(date_key: str = "date_key") -> Column:
    return F.expr(f"{date_key} div 10000").cast("int")


def _month_of(date_key: str = "date_key") -> Column:
    return F.expr(f"({date_key} div 100) % 100").cast("int")


def _quarter_of_month(month: str = "month") -> Column:
    return F.expr(f"({month} - 1) div 3 + 1").cast("int")


def _zero(col: str, dtype: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(dtype)).cast(dtype).alias(col)


CALL_MEASURES = ("berth_waiting_hours", "at_berth_hours", "turnaround_hours", "delay_hours", "crane_moves_total")
STAGED_CALL_MEASURES = (*CALL_MEASURES, "crane_moves_per_hour")


def counted(facts: DataFrame, measures: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with ``n``, and ``n_<measure>`` for known values; stored sums have them already."""
    if "n" in facts.columns:
        return facts
    known = [F.col(m).isNotNull().cast("long").alias(f"n_{m}") for m in measures]
    return facts.select("*", F.lit(1).cast("long").alias("n"), *known)


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _mean_of(measure: str, scale: int, value_scale: int = 2) -> Column:
    """Exact mean of the known values of a ``counted`` measure."""
    return div_round(F.sum(measure), F.sum(f"n_{measure}"), scale, num_scale=value_scale, precision=10)


def _delayed_sum() -> Column:
    return F.sum(F.col("is_delayed") * F.col("n"))


def _call_kpis(delayed: Column | None = None) -> list[Column]:
    """Per-group call measures: counts and exact rounded means of the non-NULL values."""
    delayed = delayed if delayed is not None else _count_where(F.col("is_delayed") == 1)
    return [
        F.sum("n").alias("total_calls"),
        delayed.cast("long").alias("delayed_calls"),
        _mean_of("berth_waiting_hours", 2).alias("avg_waiting_hours"),
        _mean_of("at_berth_hours", 2).alias("avg_berth_hours"),
        _mean_of("turnaround_hours", 2).alias("avg_turnaround_hours"),
        _mean_of("crane_moves_total", 0, value_scale=0).alias("avg_crane_moves"),
    ]


def _cargo_totals(value_places: int | None = 0) -> list[Column]:
    value = F.sum("cargo_value_usd")
    return [
        F.sum("teu_count").cast("long").alias("total_teu"),
        F.sum("weight_tonnes").cast("decimal(22,2)").alias("total_weight_tonnes"),
        (round_half(value, value_places, 25) if value_places is not None else value.cast("decimal(25,2)")).alias(
            "total_cargo_value_usd"
        ),
    ]


def _direction_teu() -> list[Column]:
    teu = F.col("teu_count")
    return [
        F.sum(F.when(F.col("direction_key") == 1, teu)).cast("long").alias("import_teu"),
        F.sum(F.when(F.col("direction_key") == 2, teu)).cast("long").alias("export_teu"),
        F.sum(F.when(F.col("direction_key") == 3, teu)).cast("long").alias("transshipment_teu"),
        F.sum("is_hazardous").cast("long").alias("hazardous_movements"),
    ]


def monthly_hours(prefix: str, columns: dict[str, str]) -> list[Column]:
    """Mean hours of a group of calls as the monthly mart shows them, each under ``prefix`` and its name there."""
    return [F.coalesce(mean(F.col(c), 2), F.lit(0)).cast(DEC2).alias(f"{prefix}{name}") for name, c in columns.items()]


def _port_month_grid(wh: Warehouse) -> DataFrame:
    """Every port × calendar month of the warehouse's range: each port row expanded by the months."""
    months = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(name).alias("month_name"),
                 F.lit((m - 1) // 3 + 1).alias("quarter"))
        for y, m, name in calendar_months(wh.calendar_start, wh.calendar_end)
    ])).alias("m")
    ports = wh.dim_port.select("port_key", "port_name", "country_name", "continent", "port_type", months)
    return ports.select("port_key", "port_name", "country_name", "continent", "port_type", "m.*")


def _monthly_cargo(cargo: DataFrame) -> DataFrame:
    return (
        cargo.withColumn("year", _year_of())
        .withColumn("month", _month_of())
        .groupBy("port_key", "year", "month")
        .agg(*_cargo_totals(), *_direction_teu())
    )


def _monthly_grid_output(grid: DataFrame, calls: DataFrame, cargo: DataFrame, call_cols: list[Column]) -> DataFrame:
    keys = ["port_key", "year", "month"]
    return (
        grid.join(calls, keys, "left")
        .join(cargo, keys, "left")
        .select(
            "port_name", "country_name", "continent", "port_type", "year", "month", "month_name", "quarter",
            *call_cols,
            _zero("total_teu", "bigint"),
            _zero("total_weight_tonnes", "decimal(22,2)"),
            _zero("total_cargo_value_usd", "decimal(25,0)"),
            _zero("import_teu", "bigint"),
            _zero("export_teu", "bigint"),
            _zero("transshipment_teu", "bigint"),
            _zero("hazardous_movements", "bigint"),
            F.when(F.col("export_teu") > 0,
                   div_round(F.coalesce(F.col("import_teu"), F.lit(0)), F.col("export_teu"), 2, precision=12))
            .cast("decimal(12,2)")
            .alias("import_export_ratio"),
        )
    )


def mart_port_monthly_throughput(wh: Warehouse) -> DataFrame:
    """Port × month grid over the raw facts; empty cells are 0 except the two ratios (NULL)."""
    calls = counted(wh.fact_port_calls, CALL_MEASURES).groupBy("port_key", "year", "month").agg(*_call_kpis())
    call_cols = [
        _zero("total_calls", "bigint").alias("total_port_calls"),
        _zero("delayed_calls", "bigint"),
        pct(F.col("delayed_calls"), F.col("total_calls"), 1, precision=5).alias("delay_rate_pct"),
        _zero("avg_waiting_hours", DEC2),
        _zero("avg_berth_hours", DEC2),
        _zero("avg_turnaround_hours", DEC2),
        _zero("avg_crane_moves", "decimal(10,0)"),
    ]
    return _monthly_grid_output(_port_month_grid(wh), calls, _monthly_cargo(wh.fact_cargo_movements), call_cols)


def mart_port_throughput(
    wh: Warehouse, staged_calls: DataFrame | None = None, staged_cargo: DataFrame | None = None
) -> DataFrame:
    """The monthly grid over staged calls and cargo, with crane rate and counts per turnaround band."""
    staged_calls = staged_calls if staged_calls is not None else wh.mart("stg_port_calls")
    staged_cargo = staged_cargo if staged_cargo is not None else wh.mart("stg_cargo_movements")
    band = F.col("turnaround_band_id")
    calls = counted(staged_calls, STAGED_CALL_MEASURES).groupBy("port_key", "year", "month").agg(
        *_call_kpis(),
        _mean_of("crane_moves_per_hour", 1).alias("avg_crane_moves_per_hour"),
        *[_count_where(band == i).alias(name) for i, name in
          enumerate(["fast_calls", "normal_calls", "slow_calls", "very_slow_calls"], start=1)],
    )
    call_cols = [
        _zero("total_calls", "bigint"),
        _zero("delayed_calls", "bigint"),
        pct(F.col("delayed_calls"), F.col("total_calls"), 1, precision=5).alias("delay_rate_pct"),
        _zero("avg_waiting_hours", DEC2),
        _zero("avg_berth_hours", DEC2),
        _zero("avg_turnaround_hours", DEC2),
        _zero("avg_crane_moves_per_hour", "decimal(10,1)"),
        _zero("fast_calls", "bigint"),
        _zero("normal_calls", "bigint"),
        _zero("slow_calls", "bigint"),
        _zero("very_slow_calls", "bigint"),
    ]
    return _monthly_grid_output(_port_month_grid(wh), calls, _monthly_cargo(staged_cargo), call_cols)


def mart_terminal_performance(wh: Warehouse) -> DataFrame:
    """Terminal × year × quarter KPIs with crane productivity per crane and hour."""
    calls = (
        counted(wh.fact_port_calls, CALL_MEASURES).withColumn("quarter", _quarter_of_month())
        .groupBy("terminal_key", "port_key", "year", "quarter")
        .agg(*_call_kpis())
    )
    cargo = (
        wh.fact_cargo_movements.withColumn("year", _year_of())
        .withColumn("quarter", _quarter_of_month("(date_key div 100) % 100"))
        .groupBy("terminal_key", "year", "quarter")
        .agg(F.sum("teu_count").cast("long").alias("total_teu"),
             F.sum("weight_tonnes").cast("decimal(22,2)").alias("total_weight_tonnes"))
    )
    terminals = wh.dim_terminal.select("terminal_key", "terminal_name", "terminal_type", "crane_count")
    ports = wh.dim_port.select("port_key", "port_name")
    cranes, berth, moves = F.col("crane_count"), F.col("avg_berth_hours"), F.col("avg_crane_moves")
    return (
        calls.join(terminals, "terminal_key")
        .join(ports, "port_key")
        .join(cargo, ["terminal_key", "year", "quarter"], "left")
        .select(
            "port_name", "terminal_name", "terminal_type", "crane_count", "year", "quarter",
            F.col("total_calls").cast("bigint").alias("total_calls"),
            _zero("total_teu", "bigint"),
            _zero("total_weight_tonnes", "decimal(22,2)"),
            F.col("avg_waiting_hours").cast(DEC2).alias("avg_waiting_hours"),
            berth.cast(DEC2).alias("avg_berth_hours"),
            F.col("avg_turnaround_hours").cast(DEC2).alias("avg_turnaround_hours"),
            moves.cast("decimal(10,0)").alias("avg_crane_moves"),
            F.when((cranes > 0) & (berth > 0), div_round(moves, cranes * berth, 2, den_scale=2, precision=10))
            .alias("crane_moves_per_crane_per_hour"),
            pct(F.col("delayed_calls"), F.col("total_calls"), 1, precision=5).alias("delay_rate_pct"),
        )
    )


def mart_vessel_dwell_analysis(wh: Warehouse) -> DataFrame:
    """One labelled row per call; a star join of the call fact to seven small dimensions."""
    cal = F.broadcast(wh.calendar.select("date_key", "season_name", "is_public_holiday"))
    berth, moves, turnaround = F.col("at_berth_hours"), F.col("crane_moves_total"), F.col("turnaround_hours")
    return (
        wh.fact_port_calls.join(cal, "date_key")
        .join(wh.dim_port.select("port_key", "port_name"), "port_key")
        .join(wh.dim_terminal.select("terminal_key", "terminal_name"), "terminal_key")
        .join(wh.dim_vessel.select("vessel_key", "vessel_name"), "vessel_key")
        .join(wh.dim_carrier.select("carrier_key", "carrier_name", "alliance"), "carrier_key")
        .join(wh.dim_ship_size_class.select("ship_size_class_key", F.col("class_name").alias("ship_size_class")),
              "ship_size_class_key")
        .join(wh.dim_route.select("route_key", "route_name", "trade_lane"), "route_key")
        .select(
            "port_call_id", "port_name", "terminal_name", "vessel_name", "carrier_name", "alliance",
            "ship_size_class", "route_name", "trade_lane", "arrival_datetime", "departure_datetime",
            "berth_waiting_hours", "at_berth_hours", "turnaround_hours", "delay_hours", "crane_moves_total",
            "is_delayed", "season_name", "is_public_holiday",
            F.when(berth != 0, div_round(moves, berth, 1, den_scale=2, precision=12)).alias("crane_moves_per_hour"),
            bands.turnaround_band(turnaround).alias("turnaround_band"),
        )
    )


def mart_cargo_by_route_and_direction(wh: Warehouse) -> DataFrame:
    """Cargo volumes grouped by port, route, direction, cargo type names and calendar quarter.

    Aggregates first on integer keys (map-side partial aggregation keeps the shuffle small), then
    attaches labels and re-aggregates the small result by the names.
    """
    cal = F.broadcast(wh.calendar.select("date_key", "year", "quarter"))
    by_keys = (
        counted(wh.fact_cargo_movements).join(cal, "date_key")
        .where(F.col("direction_key").isin(*bands.DIRECTIONS))
        .groupBy("port_key", "route_key", "direction_key", "cargo_type_key", "year", "quarter")
        .agg(
            F.sum("n").alias("movement_count"),
            F.sum("teu_count").alias("total_teu"),
            F.sum("weight_tonnes").alias("total_weight_tonnes"),
            F.sum("cargo_value_usd").alias("total_value_usd"),
            F.sum("is_hazardous").alias("hazardous_movement_count"),
        )
    )
    names = ["port_name", "country_name", "route_name", "trade_lane", "direction_name", "cargo_type_name",
             "cargo_category", "year", "quarter"]
    return (
        by_keys.join(wh.dim_port.select("port_key", "port_name", "country_name"), "port_key")
        .join(wh.dim_route.select("route_key", "route_name", "trade_lane"), "route_key")
        .join(wh.dim_cargo_type.select("cargo_type_key", "cargo_type_name", "cargo_category"), "cargo_type_key")
        .withColumn("direction_name", bands.direction_name(F.col("direction_key")))
        .groupBy(*names)
        .agg(
            F.sum("movement_count").cast("bigint").alias("movement_count"),
            F.sum("total_teu").cast("bigint").alias("total_teu"),
            F.sum("total_weight_tonnes").cast("decimal(22,2)").alias("total_weight_tonnes"),
            F.sum("total_value_usd").cast("decimal(25,2)").alias("total_value_usd"),
            F.sum("hazardous_movement_count").cast("bigint").alias("hazardous_movement_count"),
        )
    )


def _cargo_per_call(cargo: DataFrame) -> DataFrame:
    """Cargo totals per call; partial aggregation shrinks cargo before the shuffle by call id."""
    return cargo.groupBy("port_call_id").agg(
        F.sum("teu_count").alias("teu"), F.sum("weight_tonnes").alias("weight")
    )


def mart_carrier_market_share(wh: Warehouse) -> DataFrame:
    """Carrier TEU and call shares within port and year, by the call's port, carrier and date."""
    calls = wh.fact_port_calls.select("port_call_id", "port_key", "carrier_key", "date_key")
    cal = F.broadcast(wh.calendar.select("date_key", "year"))
    by_keys = (
        _cargo_per_call(wh.fact_cargo_movements)
        .join(calls, "port_call_id")
        .join(cal, "date_key")
        .groupBy("port_key", "carrier_key", "year")
        .agg(F.sum("teu").alias("teu"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("calls"))
    )
    return carrier_shares(wh, by_keys)


def carrier_shares(wh: Warehouse, by_keys: DataFrame) -> DataFrame:
    """The market share mart from ``teu``, ``weight`` and ``calls`` per port_key, carrier_key and year."""
    names = ["port_name", "carrier_name", "alliance", "year"]
    grouped = (
        by_keys.join(wh.dim_port.select("port_key", "port_name"), "port_key")
        .join(wh.dim_carrier.select("carrier_key", "carrier_name", "alliance"), "carrier_key")
        .groupBy(*names)
        .agg(
            F.sum("teu").cast("bigint").alias("carrier_teu"),
            F.sum("weight").cast("decimal(22,2)").alias("carrier_weight_tonnes"),
            F.sum("calls").cast("bigint").alias("carrier_calls"),
        )
    )
    market = Window.partitionBy("port_name", "year")
    return grouped.select(
        *names, "carrier_teu", "carrier_weight_tonnes", "carrier_calls",
        pct(F.col("carrier_teu"), F.sum("carrier_teu").over(market), 2, precision=7).alias("teu_share_pct"),
        pct(F.col("carrier_calls"), F.sum("carrier_calls").over(market), 2, precision=7).alias("call_share_pct"),
    )


def mart_port_comparison_annual(wh: Warehouse) -> DataFrame:
    """Port × call year: calls, cargo, efficiency and capacity utilisation."""
    calls = counted(wh.fact_port_calls, CALL_MEASURES).groupBy("port_key", "year").agg(*_call_kpis())
    cargo = (
        wh.fact_cargo_movements.withColumn("year", _year_of())
        .groupBy("port_key", "year")
        .agg(*_cargo_totals())
    )
    ports = wh.dim_port.select("port_key", "port_name", "country_name", "continent", "port_type",
                               "annual_capacity_teu")
    capacity = F.col("annual_capacity_teu")
    return (
        calls.join(ports, "port_key")
        .join(cargo, ["port_key", "year"], "left")
        .select(
            "port_name", "country_name", "continent", "port_type", "year",
            F.col("total_calls").cast("bigint").alias("total_calls"),
            _zero("total_teu", "bigint"),
            _zero("total_weight_tonnes", "decimal(22,2)"),
            _zero("total_cargo_value_usd", "decimal(25,0)"),
            F.col("avg_waiting_hours").cast(DEC2).alias("avg_waiting_hours"),
            F.col("avg_turnaround_hours").cast(DEC2).alias("avg_turnaround_hours"),
            F.col("avg_crane_moves").cast("decimal(10,0)").alias("avg_crane_moves"),
            pct(F.col("delayed_calls"), F.col("total_calls"), 1, precision=5).alias("delay_rate_pct"),
            F.when(capacity != 0, pct(F.coalesce(F.col("total_teu"), F.lit(0)), capacity, 1, precision=8))
            .alias("capacity_utilisation_pct"),
        )
    )


def mart_vessel_performance(wh: Warehouse) -> DataFrame:
    """Carrier × ship size class × port × year performance with delay hours and TEU per call."""
    keys = ["carrier_key", "ship_size_class_key", "port_key", "year"]
    calls = counted(wh.fact_port_calls, CALL_MEASURES).groupBy(*keys).agg(
        *_call_kpis(delayed=_delayed_sum()),
        _mean_of("delay_hours", 2).alias("avg_delay_hours"),
    )
    cargo = (
        wh.fact_cargo_movements.withColumn("year", _year_of())
        .groupBy(*keys)
        .agg(F.sum("teu_count").alias("total_teu"), F.sum("weight_tonnes").alias("total_weight_tonnes"))
    )
    carriers = wh.dim_carrier.select("carrier_key", "carrier_name", "alliance", "hq_country")
    classes = wh.dim_ship_size_class.select("ship_size_class_key", F.col("class_name").alias("ship_size_class"))
    ports = wh.dim_port.select("port_key", "port_name")
    teu = F.coalesce(F.col("total_teu"), F.lit(0))
    return (
        calls.join(carriers, "carrier_key")
        .join(classes, "ship_size_class_key")
        .join(ports, "port_key")
        .join(cargo, keys, "left")
        .select(
            "carrier_name", "alliance", "hq_country", "ship_size_class", "port_name", "year",
            F.col("total_calls").cast("bigint").alias("total_calls"),
            F.col("delayed_calls").cast("bigint").alias("delayed_calls"),
            pct(F.col("delayed_calls"), F.col("total_calls"), 1, precision=7).alias("delay_rate_pct"),
            F.col("avg_waiting_hours").cast(DEC2).alias("avg_waiting_hours"),
            F.col("avg_berth_hours").cast(DEC2).alias("avg_berth_hours"),
            F.col("avg_turnaround_hours").cast(DEC2).alias("avg_turnaround_hours"),
            F.col("avg_delay_hours").cast(DEC2).alias("avg_delay_hours"),
            F.col("avg_crane_moves").cast("decimal(10,0)").alias("avg_crane_moves"),
            teu.cast("bigint").alias("total_teu"),
            _zero("total_weight_tonnes", "decimal(22,2)"),
            div_round(teu, F.col("total_calls"), 0, precision=12).alias("avg_teu_per_call"),
        )
    )


def mart_route_analysis(wh: Warehouse) -> DataFrame:
    """Route × port × direction × quarter cargo with the calls' delays and a congestion index.

    Cargo and calls are aggregated separately to the route-port-quarter grain before the join; the
    call figures repeat for every direction.
    """
    cargo = (
        counted(wh.fact_cargo_movements).where(F.col("direction_key").isin(*bands.DIRECTIONS))
        .withColumn("year", _year_of())
        .withColumn("quarter", _quarter_of_month("(date_key div 100) % 100"))
        .groupBy("route_key", "port_key", "direction_key", "year", "quarter")
        .agg(
            F.sum("n").alias("movement_count"),
            F.sum("teu_count").alias("total_teu"),
            F.sum("weight_tonnes").alias("total_weight_tonnes"),
            F.sum("cargo_value_usd").alias("total_value_usd"),
        )
    )
    calls = (
        counted(wh.fact_port_calls, CALL_MEASURES).withColumn("quarter", _quarter_of_month())
        .groupBy("route_key", "port_key", "year", "quarter")
        .agg(
            _mean_of("berth_waiting_hours", 2).alias("avg_waiting_hours"),
            _mean_of("turnaround_hours", 2).alias("avg_turnaround_hours"),
            pct(_delayed_sum(), F.sum("n"), 1, precision=7).alias("delay_rate_pct"),
        )
    )
    routes = wh.dim_route.select("route_key", "route_name", "trade_lane", "origin_region", "destination_region",
                                 "avg_transit_days")
    ports = wh.dim_port.select("port_key", "port_name")
    waiting = F.coalesce(F.col("avg_waiting_hours"), F.lit(0).cast(DEC2))
    transit = F.col("avg_transit_days")
    return (
        cargo.join(routes, "route_key")
        .join(ports, "port_key")
        .join(calls, ["route_key", "port_key", "year", "quarter"], "left")
        .select(
            "route_name", "trade_lane", "origin_region", "destination_region", "avg_transit_days", "port_name",
            bands.direction_name(F.col("direction_key")).alias("direction_name"),
            "year", "quarter",
            F.col("movement_count").cast("bigint").alias("movement_count"),
            F.col("total_teu").cast("bigint").alias("total_teu"),
            F.col("total_weight_tonnes").cast("decimal(22,2)").alias("total_weight_tonnes"),
            round_half(F.col("total_value_usd"), 0, 25).alias("total_value_usd"),
            waiting.cast(DEC2).alias("avg_waiting_hours"),
            _zero("avg_turnaround_hours", DEC2),
            _zero("delay_rate_pct", "decimal(7,1)"),
            F.when(transit != 0, pct(waiting, transit * 24, 2, part_scale=2, precision=10))
            .alias("congestion_index_pct"),
        )
    )


MARTS = {
    "mart_port_monthly_throughput": mart_port_monthly_throughput,
    "mart_port_throughput": mart_port_throughput,
    "mart_terminal_performance": mart_terminal_performance,
    "mart_vessel_dwell_analysis": mart_vessel_dwell_analysis,
    "mart_cargo_by_route_and_direction": mart_cargo_by_route_and_direction,
    "mart_carrier_market_share": mart_carrier_market_share,
    "mart_port_comparison_annual": mart_port_comparison_annual,
    "mart_vessel_performance": mart_vessel_performance,
    "mart_route_analysis": mart_route_analysis,
}
