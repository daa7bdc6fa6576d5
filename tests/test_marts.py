import datetime as dt
from decimal import Decimal

from builders import call, cargo, warehouse
from pyspark.sql import functions as F

from portwise.operators import analysis, marts


def test_call_means_are_not_weighted_by_cargo_rows(spark):
    # Two calls of 10 h and 30 h with 9 and 1 cargo batches: the mean is 20, not 12.
    calls = [call(1, "10.00"), call(2, "30.00")]
    rows = [cargo(100 + i, 1) for i in range(9)] + [cargo(200, 2)]
    wh = warehouse(spark, calls, rows)
    annual = marts.mart_port_comparison_annual(wh).first()
    assert annual.avg_turnaround_hours == Decimal("20.00")
    assert annual.total_calls == 2 and annual.total_teu == 100
    monthly = marts.mart_port_monthly_throughput(wh).where("month = 3 and year = 2023").first()
    assert monthly.avg_turnaround_hours == Decimal("20.00") and monthly.total_port_calls == 2


def test_empty_month_is_present_with_zeros_and_null_ratios(spark):
    wh = warehouse(spark, [call(1, "10.00")], [cargo(1, 1)])
    grid = marts.mart_port_monthly_throughput(wh)
    assert grid.count() == 36
    empty = grid.where("year = 2022 and month = 5").first()
    assert empty.total_port_calls == 0 and empty.total_teu == 0 and empty.avg_waiting_hours == Decimal("0.00")
    assert empty.delay_rate_pct is None and empty.import_export_ratio is None


def test_call_without_cargo_counts_in_annual_but_not_in_market_share(spark):
    wh = warehouse(spark, [call(1, "10.00"), call(2, "12.00", carrier_key=2)], [cargo(1, 1)])
    assert marts.mart_port_comparison_annual(wh).first().total_calls == 2
    share = marts.mart_carrier_market_share(wh).collect()
    assert [(r.carrier_name, r.carrier_calls, r.teu_share_pct) for r in share] == [("Carrier One", 1, Decimal("100.00"))]


def test_calendar_quarters_for_march_and_december(spark):
    calls = [call(1, "10.00", day=dt.date(2023, 3, 31)), call(2, "10.00", day=dt.date(2023, 12, 31))]
    rows = [cargo(1, 1, day=dt.date(2023, 3, 31)), cargo(2, 2, day=dt.date(2023, 12, 31))]
    wh = warehouse(spark, calls, rows)
    routes = {(r.quarter, r.movement_count, r.avg_turnaround_hours) for r in marts.mart_route_analysis(wh).collect()}
    assert routes == {(1, 1, Decimal("10.00")), (4, 1, Decimal("10.00"))}
    terminals = {r.quarter for r in marts.mart_terminal_performance(wh).collect()}
    assert terminals == {1, 4}


def test_no_cranes_or_berth_time_gives_null_ratio(spark):
    wh = warehouse(spark, [call(1, "10.00", berth="0.00")], [cargo(1, 1)])
    assert marts.mart_vessel_dwell_analysis(wh).first().crane_moves_per_hour is None
    assert marts.mart_terminal_performance(wh).first().crane_moves_per_crane_per_hour is None


def test_seasonality_and_trade_balance(spark):
    calls = [call(1, "10.00", day=dt.date(2023, 1, 5)), call(2, "10.00", day=dt.date(2023, 2, 5))]
    rows = [cargo(1, 1, teu=30, day=dt.date(2023, 1, 5), direction_key=1),
            cargo(2, 2, teu=10, day=dt.date(2023, 2, 5), direction_key=2)]
    wh = warehouse(spark, calls, rows)
    idx = {r.month: r.seasonality_index for r in analysis.seasonality_index(wh).collect()}
    assert idx == {1: Decimal("150.0"), 2: Decimal("50.0")}
    balance = analysis.trade_balance(wh).first()
    assert (balance.annual_import_teu, balance.annual_export_teu, balance.import_export_ratio) == (
        30, 10, Decimal("3.00"))


def test_staging_fills_nulls_and_classifies(spark):
    wh = warehouse(spark, [call(1, None, waiting=None, berth="4.00", moves=10)], [cargo(1, 1, teu=0)])
    staged = wh.mart("stg_port_calls").first()
    assert staged.turnaround_hours == Decimal("0.00") and staged.turnaround_band_id == 1
    assert staged.waiting_band == "No Wait" and staged.crane_moves_per_hour == Decimal("2.50")
    staged_cargo = wh.mart("stg_cargo_movements").first()
    assert staged_cargo.tonnes_per_teu is None and staged_cargo.turnaround_band == "Fast (<24h)"
    assert wh.mart("stg_port_calls").where(F.col("port_region").isNull()).count() == 0


def test_views_expose_tables_and_marts(spark):
    wh = warehouse(spark, [call(1, "10.00")], [cargo(1, 1)])
    names = wh.register_views()
    assert {"fact_port_calls", "calendar_dim_date", "mart_route_analysis"} <= set(names)
    assert spark.sql("select total_calls from mart_port_comparison_annual").first()[0] == 1


def test_slicers_by_alliance_and_direction(spark):
    from portwise.operators import dashboards

    calls = [call(1, "10.00", carrier_key=1), call(2, "20.00", carrier_key=2)]
    rows = [cargo(1, 1, teu=5, carrier_key=1, direction_key=1), cargo(2, 2, teu=7, carrier_key=2, direction_key=2)]
    wh = warehouse(spark, calls, rows)
    sliced = dashboards.apply_slicers(wh, port_key=1, alliances=["Blue"]).first()
    assert (sliced.total_calls, sliced.total_teu, sliced.first_month, sliced.last_month) == (1, 5, "2022-04", "2023-03")
    exports = dashboards.apply_slicers(wh, port_key=1, direction_keys=[2]).first()
    assert (exports.total_calls, exports.total_teu) == (2, 7)
