"""Random command logs folded by Spark equal the sequential model, in one piece or split in two."""

import datetime as dt
from decimal import Decimal

from builders import table
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from yard_model import replay

from portwise.operators import yard
from portwise.schemas import TABLES

UTC = dt.timezone.utc
# Made-up container numbers for the test; one is lower case, one is short.
NUMBERS = ["ABCU0000001", "ABCU0000002", "abcu0000001", "ABCU000003"]
EVENTS = ["gate-in", "discharge", "load", "shift", "gate-out", "maintenance-block", "release", "Load"]


@st.composite
def commands(draw):
    rows = []
    for seq in range(draw(st.integers(1, 25))):
        kind = draw(st.sampled_from(["gate_in", "move", "event"]))
        row = dict(seq=seq * 7, kind=kind, container_number=draw(st.sampled_from(NUMBERS)),
                   operator=draw(st.sampled_from(["op", None])),
                   received_at=dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=seq))
        if kind == "gate_in":
            row.update(iso_type_code="22G1", size_feet=draw(st.sampled_from([20, 40, 42])), port_key=1,
                       terminal_key=draw(st.sampled_from([1, 2, 3])), carrier_key=draw(st.sampled_from([1, 2])),
                       cargo_value_usd=Decimal(draw(st.sampled_from(["10.00", "-1.00"]))))
        elif kind == "move":
            row.update(to_block=draw(st.sampled_from(["A01", "B02", ""])), to_row=draw(st.integers(0, 3)),
                       to_bay=1, to_tier=1)
        else:
            row.update(event_type=draw(st.sampled_from(EVENTS)),
                       event_timestamp=dt.datetime(2023, 12, 1, tzinfo=UTC))
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(dict(row))  # a replayed copy of the same seq
    return rows


def _naive(value):
    """Instants as Spark returns them in a UTC session: naive UTC datetimes."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _dims(spark):
    return dict(
        ports=table(spark, "dim_port", [dict(port_key=1, port_code="P", port_name="P", country_code="ES",
                                               country_name="S", region="R", continent="E", un_locode="U",
                                               latitude=Decimal("0"), longitude=Decimal("0"), port_type="H")]),
        terminals=table(spark, "dim_terminal", [dict(terminal_key=t, port_key=1, terminal_code=f"T{t}",
                                                     terminal_name=f"T{t}", terminal_type="C", berths=1,
                                                     max_draft_m=Decimal("1")) for t in (1, 2)]),
        carriers=table(spark, "dim_carrier", [dict(carrier_key=1, carrier_code="C1", carrier_name="C1",
                                                   hq_country="ES")]),
        calls=table(spark, "fact_port_calls", []),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=commands(), split=st.integers(0, 200), width=st.sampled_from([5, 30, 10_000]))
def test_random_logs_match_the_model(spark, log, split, width):
    dims = _dims(spark)
    df = table(spark, "yard_commands", log)
    validated = yard.validate(df, **dims)
    state = {r.container_number: r.asDict() for r in yard.container_state(validated).collect()}
    folded = yard.fold(validated, width=width)
    audit = sorted(tuple(r) for r in yard.event_log(folded).select(*yard.LOG_COLUMNS).collect())
    full_rows = [{c.name: _naive(row.get(c.name)) for c in TABLES["yard_commands"]} for row in log]
    m_state, m_log, _ = replay(full_rows, {1}, {1, 2}, {1}, set())
    assert state == {k: {c: v.get(c) for c in yard.STATE_COLUMNS} for k, v in m_state.items()}
    assert audit == sorted(tuple(r[c] for c in yard.LOG_COLUMNS) for r in m_log)
    first = yard.validate(df.where(F.col("seq") < split), **dims)
    rest = yard.validate(df.where(F.col("seq") >= split), **dims)
    merged = yard.container_state(rest, yard.container_state(first))
    assert {r.container_number: r.asDict() for r in merged.collect()} == state
