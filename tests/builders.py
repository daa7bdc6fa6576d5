"""Small hand-written tables in the declared schemas, for edge-case tests; every row is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from portwise.schemas import TABLES, struct_type
from portwise.sources.warehouse import Warehouse


def table(spark, name: str, rows: list[dict]):
    cols = [c.name for c in TABLES[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], struct_type(name))


def port(key=1, name="Port One", capacity=1000):
    return dict(port_key=key, port_code=f"P{key}", port_name=name, country_code="ES", country_name="Spain",
                region="South", continent="Europe", un_locode=f"ES P{key}", latitude=Decimal("1.000000"),
                longitude=Decimal("1.000000"), port_type="Hub", annual_capacity_teu=capacity)


def call(cid, turnaround, day=dt.date(2023, 3, 10), port_key=1, terminal_key=1, carrier_key=1, route_key=1,
         delayed=0, waiting="1.00", berth="5.00", moves=100):
    arrival = dt.datetime.combine(day, dt.time(8, 0))
    return dict(port_call_id=cid, date_key=day.year * 10000 + day.month * 100 + day.day, port_key=port_key,
                terminal_key=terminal_key, vessel_key=1, carrier_key=carrier_key, ship_size_class_key=1,
                route_key=route_key, arrival_datetime=arrival, berth_datetime=arrival,
                departure_datetime=arrival + dt.timedelta(hours=1),
                berth_waiting_hours=Decimal(waiting) if waiting is not None else None,
                at_berth_hours=Decimal(berth) if berth is not None else None,
                turnaround_hours=Decimal(turnaround) if turnaround is not None else None,
                crane_moves_total=moves, is_delayed=delayed, delay_hours=Decimal("0.00"), year=day.year,
                month=day.month)


def cargo(mid, cid, teu=10, day=dt.date(2023, 3, 10), port_key=1, direction_key=1, route_key=1, carrier_key=1,
          weight="100.00", value="1000.00", hazardous=0, cargo_type_key=1):
    return dict(cargo_movement_id=mid, port_call_id=cid, date_key=day.year * 10000 + day.month * 100 + day.day,
                port_key=port_key, terminal_key=1, vessel_key=1, carrier_key=carrier_key,
                cargo_type_key=cargo_type_key, direction_key=direction_key, country_key=1, route_key=route_key,
                incoterm_key=1, ship_size_class_key=1, teu_count=teu,
                weight_tonnes=Decimal(weight) if weight is not None else None, unit_count=teu,
                cargo_value_usd=Decimal(value), is_hazardous=hazardous)


def warehouse(spark, calls: list[dict], cargo_rows: list[dict], ports: list[dict] | None = None, routes=None):
    tables = {
        "dim_port": table(spark, "dim_port", ports or [port()]),
        "dim_terminal": table(spark, "dim_terminal", [dict(
            terminal_key=1, port_key=1, terminal_code="T1", terminal_name="Terminal One", terminal_type="Container",
            berths=2, max_draft_m=Decimal("12.00"), crane_count=4, annual_capacity_teu=100)]),
        "dim_carrier": table(spark, "dim_carrier", [
            dict(carrier_key=1, carrier_code="C1", carrier_name="Carrier One", alliance="Blue", hq_country="ES"),
            dict(carrier_key=2, carrier_code="C2", carrier_name="Carrier Two", alliance=None, hq_country="IT")]),
        "dim_route": table(spark, "dim_route", routes or [dict(
            route_key=1, route_code="R1", route_name="Route One", trade_lane="Lane", origin_region="A",
            destination_region="B", avg_transit_days=10)]),
        "dim_ship_size_class": table(spark, "dim_ship_size_class", [dict(
            ship_size_class_key=1, class_name="Feeder", min_teu=0, max_teu=999, min_dwt=0, max_dwt=9999)]),
        "dim_vessel": table(spark, "dim_vessel", [dict(
            vessel_key=1, imo_number=1234567, vessel_name="Vessel", vessel_type="Container", flag_country="ES",
            built_year=2000, gross_tonnage=1, deadweight_tonnes=1, teu_capacity=1, loa_meters=1,
            ship_size_class_key=1)]),
        "dim_cargo_type": table(spark, "dim_cargo_type", [dict(
            cargo_type_key=1, cargo_type_code="FCL", cargo_type_name="Full container", cargo_category="Container",
            unit="TEU", is_hazmat_capable=False)]),
        "fact_port_calls": table(spark, "fact_port_calls", calls),
        "fact_cargo_movements": table(spark, "fact_cargo_movements", cargo_rows),
    }
    return Warehouse(spark, tables=tables)
