"""Declared tables of the warehouse and the yard: column types, defaults and key columns.

The schema is fixed and declared here once. Readers of raw files (CSV, Parquet from other
systems), the loaders and the schema-conforming step all take their types and defaults from
these declarations, so a table means the same thing wherever it is read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    default: Any = None
    required: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


def _cols(spec: str, required: str = "", defaults: dict[str, Any] | None = None) -> tuple[Column, ...]:
    defaults = defaults or {}
    req = set(required.split())
    out = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, dtype = item.split()
        out.append(Column(name, dtype, defaults.get(name), name in req))
    return tuple(out)


_MEASURE_DEFAULTS_CALLS = {
    "berth_waiting_hours": "0.00",
    "at_berth_hours": "0.00",
    "turnaround_hours": "0.00",
    "crane_moves_total": 0,
    "is_delayed": 0,
    "delay_hours": "0.00",
}

_MEASURE_DEFAULTS_CARGO = {
    "teu_count": 0,
    "weight_tonnes": "0.00",
    "unit_count": 0,
    "cargo_value_usd": "0.00",
    "is_hazardous": 0,
}

TABLES: dict[str, tuple[Column, ...]] = {
    "dim_port": _cols(
        "port_key int, port_code string, port_name string, country_code string, country_name string, "
        "region string, continent string, un_locode string, latitude decimal(9,6), longitude decimal(9,6), "
        "port_type string, annual_capacity_teu int",
        required="port_key port_code port_name country_code country_name region continent un_locode "
        "latitude longitude port_type",
    ),
    "dim_terminal": _cols(
        "terminal_key int, port_key int, terminal_code string, terminal_name string, terminal_type string, "
        "berths int, max_draft_m decimal(5,2), crane_count int, annual_capacity_teu int",
        required="terminal_key port_key terminal_code terminal_name terminal_type berths max_draft_m",
        defaults={"crane_count": 0, "annual_capacity_teu": 0},
    ),
    "dim_ship_size_class": _cols(
        "ship_size_class_key int, class_name string, min_teu int, max_teu int, min_dwt int, max_dwt int, "
        "description string",
        required="ship_size_class_key class_name min_teu max_teu min_dwt max_dwt",
    ),
    "dim_vessel": _cols(
        "vessel_key int, imo_number int, vessel_name string, vessel_type string, flag_country string, "
        "built_year int, gross_tonnage int, deadweight_tonnes int, teu_capacity int, loa_meters int, "
        "ship_size_class_key int",
        required="vessel_key imo_number vessel_name vessel_type flag_country built_year gross_tonnage "
        "deadweight_tonnes loa_meters ship_size_class_key",
        defaults={"teu_capacity": 0},
    ),
    "dim_carrier": _cols(
        "carrier_key int, carrier_code string, carrier_name string, alliance string, hq_country string",
        required="carrier_key carrier_code carrier_name hq_country",
    ),
    "dim_route": _cols(
        "route_key int, route_code string, route_name string, trade_lane string, origin_region string, "
        "destination_region string, avg_transit_days int",
        required="route_key route_code route_name trade_lane origin_region destination_region",
    ),
    "dim_cargo_type": _cols(
        "cargo_type_key int, cargo_type_code string, cargo_type_name string, cargo_category string, "
        "unit string, is_hazmat_capable boolean",
        required="cargo_type_key cargo_type_code cargo_type_name cargo_category unit",
        defaults={"is_hazmat_capable": False},
    ),
    "fact_port_calls": _cols(
        "port_call_id bigint, date_key int, port_key int, terminal_key int, vessel_key int, carrier_key int, "
        "ship_size_class_key int, route_key int, arrival_datetime timestamp_ntz, "
        "berth_datetime timestamp_ntz, departure_datetime timestamp_ntz, berth_waiting_hours decimal(8,2), "
        "at_berth_hours decimal(8,2), turnaround_hours decimal(8,2), crane_moves_total int, is_delayed int, "
        "delay_hours decimal(8,2), year int, month int",
        required="port_call_id date_key port_key terminal_key vessel_key carrier_key ship_size_class_key "
        "route_key arrival_datetime berth_datetime departure_datetime year month",
        defaults=_MEASURE_DEFAULTS_CALLS,
    ),
    "fact_cargo_movements": _cols(
        "cargo_movement_id bigint, port_call_id bigint, date_key int, port_key int, terminal_key int, "
        "vessel_key int, carrier_key int, cargo_type_key int, direction_key int, country_key int, "
        "route_key int, incoterm_key int, ship_size_class_key int, teu_count int, weight_tonnes decimal(12,2), "
        "unit_count int, cargo_value_usd decimal(15,2), is_hazardous int",
        required="cargo_movement_id port_call_id date_key port_key terminal_key vessel_key carrier_key "
        "cargo_type_key direction_key country_key route_key incoterm_key ship_size_class_key",
        defaults=_MEASURE_DEFAULTS_CARGO,
    ),
    "ops_yard_block": _cols(
        "yard_block_id bigint, port_key int, terminal_key int, block_code string, row_count int, "
        "bay_count int, tier_count int, block_type string, is_active boolean, created_at timestamp",
        required="yard_block_id port_key terminal_key block_code row_count bay_count tier_count block_type "
        "created_at",
        defaults={"is_active": True},
    ),
    "yard_commands": _cols(
        "seq bigint, kind string, received_at timestamp, container_number string, operator string, "
        "iso_type_code string, size_feet int, port_key int, terminal_key int, carrier_key int, "
        "is_hazardous boolean, is_reefer boolean, cargo_value_usd decimal(15,2), to_block string, "
        "to_row int, to_bay int, to_tier int, port_call_id bigint, event_type string, "
        "event_timestamp timestamp, from_position string, to_position string",
        required="seq kind received_at container_number",
    ),
    "maintenance_requests": _cols(
        "request_seq bigint, received_at timestamp, block_code string, terminal_key int, "
        "start_time timestamp, end_time timestamp, reason string, operator string",
        required="request_seq received_at block_code terminal_key start_time end_time reason",
    ),
}

# Tables replaced by a warehouse load, dimensions before facts.
WAREHOUSE_TABLES = (
    "dim_port",
    "dim_terminal",
    "dim_ship_size_class",
    "dim_vessel",
    "dim_carrier",
    "dim_route",
    "dim_cargo_type",
    "fact_port_calls",
    "fact_cargo_movements",
)

# Natural (business) keys, besides each table's first column.
NATURAL_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "dim_port": (("port_code",),),
    "dim_terminal": (("terminal_code",),),
    "dim_ship_size_class": (("class_name",),),
    "dim_vessel": (("imo_number",),),
    "dim_carrier": (("carrier_code",),),
    "dim_route": (("route_code",),),
    "dim_cargo_type": (("cargo_type_code",),),
    "ops_yard_block": (("terminal_key", "block_code"),),
}

# Reference keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_terminal", "port_key", "dim_port", "port_key"),
    ("dim_vessel", "ship_size_class_key", "dim_ship_size_class", "ship_size_class_key"),
    ("ops_yard_block", "port_key", "dim_port", "port_key"),
    ("ops_yard_block", "terminal_key", "dim_terminal", "terminal_key"),
    ("fact_port_calls", "port_key", "dim_port", "port_key"),
    ("fact_port_calls", "terminal_key", "dim_terminal", "terminal_key"),
    ("fact_port_calls", "vessel_key", "dim_vessel", "vessel_key"),
    ("fact_port_calls", "carrier_key", "dim_carrier", "carrier_key"),
    ("fact_port_calls", "ship_size_class_key", "dim_ship_size_class", "ship_size_class_key"),
    ("fact_port_calls", "route_key", "dim_route", "route_key"),
    ("fact_cargo_movements", "port_call_id", "fact_port_calls", "port_call_id"),
    ("fact_cargo_movements", "port_key", "dim_port", "port_key"),
    ("fact_cargo_movements", "terminal_key", "dim_terminal", "terminal_key"),
    ("fact_cargo_movements", "vessel_key", "dim_vessel", "vessel_key"),
    ("fact_cargo_movements", "carrier_key", "dim_carrier", "carrier_key"),
    ("fact_cargo_movements", "cargo_type_key", "dim_cargo_type", "cargo_type_key"),
    ("fact_cargo_movements", "route_key", "dim_route", "route_key"),
    ("fact_cargo_movements", "ship_size_class_key", "dim_ship_size_class", "ship_size_class_key"),
)

# Closed value sets of the yard.
EVENT_TYPES = ("gate-in", "discharge", "load", "shift", "gate-out", "maintenance-block", "release")
BLOCK_TYPES = ("import", "export", "reefer", "hazmat", "empty")
CONTAINER_STATUSES = ("pre-advised", "on-terminal", "in-yard", "at-quay", "loaded", "departed", "on-hold")
CONTAINER_SIZES = (20, 40, 45, 48)

# Status a lifecycle event sets on the container master.
EVENT_STATUS = {
    "gate-in": "on-terminal",
    "release": "on-terminal",
    "discharge": "at-quay",
    "load": "loaded",
    "shift": "in-yard",
    "maintenance-block": "in-yard",
    "gate-out": "departed",
}

# Statuses of containers no longer standing in the yard.
GONE_STATUSES = ("departed", "loaded")


def columns(table: str) -> tuple[Column, ...]:
    return TABLES[table]


def struct_type(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.spark_type, True) for c in TABLES[table]])


def key_column(table: str) -> str:
    return TABLES[table][0].name
