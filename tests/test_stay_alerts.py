"""Overstay alerts on made-up yard commands that arrive in several files, also twice, and around restarts."""

import datetime as dt

import pytest
from builders import table
from test_yard import _cmd, _dims

from portwise.streaming.stay_alerts import StayAlerts

GATE = dict(iso_type_code="22G1", size_feet=20, port_key=1, terminal_key=1, carrier_key=1)


def _at(day, second=0):
    return dt.datetime(2024, 3, day, 8, 0, second, tzinfo=dt.timezone.utc)


def _commands():
    on = lambda day, second=0: dict(received_at=_at(day, second))
    leaves = lambda seq, name, kind, time: _cmd(seq, "event", name, event_type=kind, event_timestamp=_at(1), **time)
    return [
        _cmd(1, "gate_in", "AAAU0000001", **GATE, **on(1)), _cmd(2, "gate_in", "BBBU0000001", **GATE, **on(1)),
        _cmd(3, "gate_in", "CCCU0000001", **GATE, **on(2)), _cmd(4, "gate_in", "AAAU0000001", **GATE, **on(5)),
        leaves(5, "BBBU0000001", "load", on(8)),  # exactly seven days
        _cmd(6, "move", "x", **on(8, 1)),  # refused, but it moves the clock past the limit of the first container
        leaves(7, "AAAU0000001", "gate-out", on(8, 2)), leaves(8, "AAAU0000001", "gate-out", on(8, 3)),
        _cmd(9, "gate_in", "AAAU0000001", **GATE, **on(9)), leaves(10, "CCCU0000001", "load", on(9)),
        _cmd(11, "gate_in", "BBBU0000001", **GATE, **on(10)), _cmd(12, "move", "x", **on(20)),
        _cmd(13, "gate_in", "DDDU0000001", **GATE, **on(11)),  # received out of order: the clock is ahead already
        _cmd(14, "gate_in", "EEEU0000001", **GATE, **on(19)),
    ]


@pytest.mark.parametrize("cuts", [[0, 14], [0, 3, 6, 11, 14]])
def test_one_alert_per_long_stay_however_the_log_is_cut(spark, tmp_path, cuts):
    rows = _commands()
    dims = _dims(spark)
    job = StayAlerts(spark, f"{tmp_path}/yard", *dims.values(), table(spark, "ops_yard_block", []))
    parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    for k, part in enumerate([*parts, parts[0]]):  # the first file arrives twice
        table(spark, "yard_commands", part + part[:1]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        if k != 1:
            job.start(f"{tmp_path}/log", f"{tmp_path}/progress").awaitTermination()
    found = {r.event_id: r for r in job.alerts().collect()}
    assert sorted(found) == [1, 9, 11, 13] and job.alerts().count() == 4
    assert found[1].due_at.astimezone(dt.timezone.utc) == _at(8) and found[9].container_number == "AAAU0000001"
    job.apply_batch(table(spark, "yard_commands", parts[-1]), len(parts) + 5)  # delivered again
    assert job.alerts().count() == 4


def test_files_of_a_table_need_not_follow_the_log(spark, tmp_path):
    rows = _commands()
    job = StayAlerts(spark, f"{tmp_path}/yard", *_dims(spark).values(), table(spark, "ops_yard_block", []))
    for part in (rows[7:], rows[:7]):
        table(spark, "yard_commands", part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    job.start(f"{tmp_path}/log", f"{tmp_path}/progress", files_per_batch=None).awaitTermination()
    assert sorted(r.event_id for r in job.alerts().collect()) == [1, 9, 11, 13]
