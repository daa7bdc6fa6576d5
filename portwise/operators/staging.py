"""Staging: calls and cargo cleaned (NULL measures as 0) and enriched with bands and calendar flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.exact import div_round
from ..sources.warehouse import Warehouse

CALL_MEASURES = {
    "berth_waiting_hours": "decimal(8,2)",
    "at_berth_hours": "decimal(8,2)",
    "turnaround_hours": "decimal(8,2)",
    "crane_moves_total": "int",
    "is_delayed": "int",
    "delay_hours": "decimal(8,2)",
}

CARGO_MEASURES = {
    "teu_count": "int",
    "weight_tonnes": "decimal(12,2)",
    "unit_count": "int",
    "cargo_value_usd": "decimal(15,2)",
    "is_hazardous": "int",
}


def calendar_flags(wh: Warehouse) -> DataFrame:
    """The calendar columns staging attaches, one row per date_key (a small, fixed-size table)."""
    return F.broadcast(wh.calendar.select("date_key", "is_weekend", "is_public_holiday", "season_name"))


def _port_regions(wh: Warehouse) -> DataFrame:
    return wh.dim_port.select("port_key", F.col("region").alias("port_region"))


def _zero_filled(measures: dict[str, str]) -> list:
    return [F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c) for c, t in measures.items()]


def stg_port_calls(wh: Warehouse) -> DataFrame:
    """Calls with NULL measures as 0, turnaround and waiting bands, crane rate, calendar and port region."""
    calls = wh.fact_port_calls
    keep = [c for c in calls.columns if c not in CALL_MEASURES and c not in ("year", "month")]
    base = (
        calls.join(calendar_flags(wh), "date_key")
        .join(_port_regions(wh), "port_key")
        .select(*keep, *_zero_filled(CALL_MEASURES), "year", "month", "is_weekend", "is_public_holiday",
                "season_name", "port_region")
    )
    turnaround, waiting, berth = F.col("turnaround_hours"), F.col("berth_waiting_hours"), F.col("at_berth_hours")
    return base.select(
        "port_call_id", "date_key", "port_key", "terminal_key", "vessel_key", "carrier_key",
        "ship_size_class_key", "route_key", "arrival_datetime", "berth_datetime", "departure_datetime",
        *CALL_MEASURES, "year", "month",
        bands.turnaround_band_id(turnaround).alias("turnaround_band_id"),
        bands.turnaround_band(turnaround).alias("turnaround_band"),
        F.when(berth > 0, div_round(F.col("crane_moves_total"), berth, 2, den_scale=2, precision=12))
        .alias("crane_moves_per_hour"),
        bands.waiting_band(waiting).alias("waiting_band"),
        "is_weekend", "is_public_holiday", "season_name", "port_region",
    )


def stg_cargo_movements(wh: Warehouse, staged_calls: DataFrame | None = None) -> DataFrame:
    """Cargo with NULL measures as 0, weight per TEU, value tier, cargo family, calendar flags,
    the parent call's turnaround band and the port region. Batches without a staged call drop."""
    calls = (staged_calls if staged_calls is not None else wh.mart("stg_port_calls")).select(
        "port_call_id", "turnaround_band"
    )
    cargo = wh.fact_cargo_movements
    keep = [c for c in cargo.columns if c not in CARGO_MEASURES]
    base = (
        cargo.join(calendar_flags(wh), "date_key")
        .join(_port_regions(wh), "port_key")
        .join(calls, "port_call_id")
        .select(*keep, *_zero_filled(CARGO_MEASURES), "is_weekend", "is_public_holiday", "season_name",
                "turnaround_band", "port_region")
    )
    teu, weight = F.col("teu_count"), F.col("weight_tonnes")
    return base.select(
        "cargo_movement_id", "port_call_id", "date_key", "port_key", "cargo_type_key", "direction_key",
        "route_key", *CARGO_MEASURES,
        F.when(teu != 0, div_round(weight, teu, 2, num_scale=2, precision=16)).alias("tonnes_per_teu"),
        bands.value_tier(F.col("cargo_value_usd")).alias("cargo_value_tier"),
        bands.cargo_family(F.col("cargo_type_key")).alias("cargo_family"),
        "is_weekend", "is_public_holiday", "season_name", "turnaround_band", "port_region",
        "terminal_key", "vessel_key", "carrier_key", "country_key", "incoterm_key", "ship_size_class_key",
    )
