import datetime as dt

from builders import table
from decimal import Decimal

from portwise.operators import maintenance

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 8, 0, tzinfo=UTC)


def _requests(spark):
    # Made-up maintenance requests for the test.
    rows = [
        dict(request_seq=30, received_at=T0, block_code="A01", terminal_key=1, start_time=T0,
             end_time=T0 + dt.timedelta(hours=48), reason="crane", operator="op"),
        dict(request_seq=10, received_at=T0, block_code="A02", terminal_key=1, start_time=T0,
             end_time=T0 + dt.timedelta(hours=2), reason="resurfacing", operator="op"),
        dict(request_seq=20, received_at=T0, block_code="A03", terminal_key=1, start_time=T0,
             end_time=T0, reason="empty window", operator="op"),
        dict(request_seq=40, received_at=T0, block_code="A04", terminal_key=99, start_time=T0,
             end_time=T0 + dt.timedelta(hours=1), reason="unknown terminal", operator="op"),
        dict(request_seq=50, received_at=T0, block_code="A05", terminal_key=1, start_time=T0,
             end_time=T0 + dt.timedelta(hours=1), reason="", operator="op"),
    ]
    terminals = table(spark, "dim_terminal", [dict(terminal_key=1, port_key=1, terminal_code="T1", terminal_name="T1",
                                                   terminal_type="C", berths=1, max_draft_m=Decimal("1"))])
    return table(spark, "maintenance_requests", rows), terminals


def test_reservations_keys_and_activity(spark):
    requests, terminals = _requests(spark)
    res = maintenance.reserve_maintenance(requests, terminals)
    assert {(r.request_seq, r.maintenance_id) for r in res.collect()} == {(10, 1), (30, 2)}
    shifted = maintenance.reserve_maintenance(requests, terminals, existing_max_id=7)
    assert sorted(r.maintenance_id for r in shifted.collect()) == [8, 9]
    at_end = maintenance.active_maintenance(res, T0 + dt.timedelta(hours=2))
    assert [r.maintenance_id for r in at_end.collect()] == [1, 2]
    at_start = maintenance.active_maintenance(res, T0)
    assert sorted(r.maintenance_id for r in at_start.collect()) == [1, 2]


def test_conflicts_span_days(spark):
    requests, terminals = _requests(spark)
    res = maintenance.reserve_maintenance(requests, terminals)
    moves = spark.createDataFrame(
        [(1, "C1", 1, "A01", T0 + dt.timedelta(hours=30)), (2, "C2", 1, "A01", T0 + dt.timedelta(hours=49)),
         (3, "C3", 1, "a01", T0 + dt.timedelta(hours=1)), (4, "C4", 1, "A02", T0 + dt.timedelta(hours=2))],
        "seq long, container_number string, terminal_key int, to_block string, move_time timestamp")
    got = {(r.seq, r.maintenance_id) for r in maintenance.maintenance_conflicts(moves, res).collect()}
    assert got == {(1, 2), (4, 1)}
