"""A plain sequential model of the yard command fold, used as the brute-force check of the Spark jobs.

It replays commands one at a time in seq order, exactly as a single-threaded request handler would.
"""

from __future__ import annotations

from decimal import Decimal

EVENT_TYPES = ("gate-in", "discharge", "load", "shift", "gate-out", "maintenance-block", "release")
EVENT_STATUS = {
    "gate-in": "on-terminal", "release": "on-terminal", "discharge": "at-quay", "load": "loaded",
    "shift": "in-yard", "maintenance-block": "in-yard", "gate-out": "departed",
}


def reasons_of(c: dict, ports: set, terminals: set, carriers: set, calls: set) -> list[str]:
    out = []
    cn = c["container_number"].upper() if c["container_number"] is not None else None
    if cn is None or len(cn) != 11:
        out.append("container_number")
    op = c["operator"]
    if op is None or not (1 <= len(op) <= 100):
        out.append("operator")
    kind = c["kind"]
    if kind == "gate_in":
        if c["iso_type_code"] is None or len(c["iso_type_code"]) != 4:
            out.append("iso_type_code")
        size = c["size_feet"]
        if size is None or not (20 <= size <= 48):
            out.append("size_range")
        if size is None or size not in (20, 40, 45, 48):
            out.append("size_value")
        for col, known in (("port_key", ports), ("terminal_key", terminals), ("carrier_key", carriers)):
            v = c[col]
            if v is None or v <= 0 or v not in known:
                out.append(col)
        value = c["cargo_value_usd"] if c["cargo_value_usd"] is not None else Decimal(0)
        if value < 0:
            out.append("cargo_value")
    if kind == "move":
        b = c["to_block"]
        if b is None or not (1 <= len(b) <= 10):
            out.append("to_block")
        if any(c[x] is None or c[x] <= 0 for x in ("to_row", "to_bay", "to_tier")):
            out.append("position")
    if kind == "event":
        if c["event_type"] not in EVENT_TYPES:
            out.append("event_type")
        if c["event_timestamp"] is None:
            out.append("event_timestamp")
    if kind in ("move", "event") and c["port_call_id"] is not None and c["port_call_id"] not in calls:
        out.append("port_call_id")
    return out


def replay(commands: list[dict], ports: set, terminals: set, carriers: set, calls: set, state: dict | None = None):
    """Fold commands (any order given; sorted here by seq, copies dropped) into state, log and rejects."""
    state = {k: dict(v) for k, v in (state or {}).items()}
    log, rejects, seen = [], [], set()
    for c in sorted(commands, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        cn = c["container_number"].upper()
        reasons = reasons_of(c, ports, terminals, carriers, calls)
        kind = c["kind"]
        if kind in ("move", "event") and cn not in state:
            reasons.append("not_gated_in")
        if reasons:
            rejects.append({"seq": c["seq"], "kind": kind, "container_number": cn, "reasons": sorted(set(reasons))})
            continue
        if kind == "gate_in":
            if cn not in state:
                state[cn] = {
                    "container_number": cn, "iso_type_code": c["iso_type_code"], "size_feet": c["size_feet"],
                    "current_block": None, "current_row": None, "current_bay": None, "current_tier": None,
                    "vessel_key": None, "carrier_key": c["carrier_key"],
                    "is_hazardous": bool(c["is_hazardous"]) if c["is_hazardous"] is not None else False,
                    "is_reefer": bool(c["is_reefer"]) if c["is_reefer"] is not None else False,
                    "cargo_value_usd": c["cargo_value_usd"] if c["cargo_value_usd"] is not None else Decimal("0.00"),
                    "created_at": c["received_at"],
                }
            s = state[cn]
            s.update(status="on-terminal", port_key=c["port_key"], terminal_key=c["terminal_key"])
            log.append({"event_id": c["seq"], "container_number": cn, "port_call_id": None, "event_type": "gate-in",
                        "from_position": None, "to_position": None, "operator": c["operator"],
                        "event_timestamp": c["received_at"], "created_at": c["received_at"],
                        "terminal_key": s["terminal_key"]})
        elif kind == "move":
            s = state[cn]
            before = None
            if s["current_block"] is not None:
                before = f'{s["current_block"]}:{s["current_row"]}:{s["current_bay"]}:{s["current_tier"]}'
            s.update(current_block=c["to_block"], current_row=c["to_row"], current_bay=c["to_bay"],
                     current_tier=c["to_tier"], status="in-yard")
            log.append({"event_id": c["seq"], "container_number": cn, "port_call_id": c["port_call_id"],
                        "event_type": "shift", "from_position": before,
                        "to_position": f'{c["to_block"]}:{c["to_row"]}:{c["to_bay"]}:{c["to_tier"]}',
                        "operator": c["operator"], "event_timestamp": c["received_at"],
                        "created_at": c["received_at"], "terminal_key": s["terminal_key"]})
        else:
            s = state[cn]
            s["status"] = EVENT_STATUS[c["event_type"]]
            log.append({"event_id": c["seq"], "container_number": cn, "port_call_id": c["port_call_id"],
                        "event_type": c["event_type"], "from_position": c["from_position"],
                        "to_position": c["to_position"], "operator": c["operator"],
                        "event_timestamp": c["event_timestamp"], "created_at": c["received_at"],
                        "terminal_key": s["terminal_key"]})
    return state, log, rejects
