import datetime as dt

import pytest
from builders import call, cargo, table, warehouse
from test_yard import _cmd, _dims

from portwise.operators import voyages, yard, yard_stays

GATE = dict(iso_type_code="22G1", size_feet=20, port_key=1, terminal_key=1, carrier_key=1)


def _folded(spark, rows):
    return yard.fold(yard.validate(table(spark, "yard_commands", rows), **_dims(spark)), width=2)


def test_stays_end_with_the_next_move_or_departure(spark):
    # Made-up commands; the second visit's gate-out is timed before its gate-in.
    place = dict(to_row=1, to_bay=1, to_tier=1)
    at = lambda hour: dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)
    folded = _folded(spark, [
        _cmd(1, "gate_in", **GATE), _cmd(2, "move", minute=0, to_block="A01", **place),
        _cmd(3, "event", minute=5, event_type="shift", event_timestamp=at(9)),
        _cmd(4, "move", minute=30, to_block="B01", **place),
        _cmd(5, "event", event_type="gate-out", event_timestamp=at(20)),
        _cmd(6, "gate_in", minute=50, **GATE), _cmd(7, "move", minute=55, to_block="A01", **place),
        _cmd(8, "event", event_type="gate-out", event_timestamp=at(7)), _cmd(9, "gate_in", **GATE),
    ])
    stays = {r.block_code: (r.moves_in, str(r.dwell_hours), r.still_there)
             for r in yard_stays.block_dwell_times(folded, 2).collect()}
    assert stays == {"A01": (2, "0.50", False), "B01": (1, "11.50", False)}
    assert [(r.visits, str(r.avg_dwell_days)) for r in yard_stays.container_dwell_days(folded, 2).collect()] == [
        (1, "0.50")]


@pytest.mark.parametrize("hours,days", [(2, {10: "2.00"}), (20, {10: "16.00", 11: "4.00"}), (-1, {})])
def test_berth_hours_are_cut_at_midnight(spark, hours, days):
    visit = call(1, "5.00")
    visit["departure_datetime"] = visit["berth_datetime"] + dt.timedelta(hours=hours)
    found = voyages.berth_utilisation(warehouse(spark, [visit], [cargo(1, 1)]))
    assert found.count() == 1096
    assert {r.day.day: str(r.occupied_hours) for r in found.where("occupied_hours > 0").collect()} == days
