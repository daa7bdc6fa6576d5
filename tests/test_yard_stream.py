"""The yard stream in batches against one fold of the whole log, on made-up commands with a busy container and copied rows."""

import datetime as dt
import random

import pytest
from builders import table
from test_yard import _cmd, _dims

from portwise.operators import yard
from portwise.streaming.yard_stream import YardStream

GATE = dict(iso_type_code="22G1", size_feet=20, port_key=1, terminal_key=1, carrier_key=1)


def _log():
    draw, log = random.Random(5), []
    for seq in range(400):
        name = draw.choice(["BUSY0000001"] * 40 + [f"madu{k:07d}" for k in range(60)] + ["short"])
        kind = draw.choice(["gate_in", "move", "move", "event"])
        more = {
            "gate_in": GATE | dict(size_feet=draw.choice([20, 40, 41])),
            "move": dict(to_block=draw.choice(["A", "B"]), to_row=draw.randint(0, 9), to_bay=1, to_tier=1),
            "event": dict(event_type=draw.choice(["load", "release", "lost"]), event_timestamp=dt.datetime(2024, 1, 1)),
        }[kind]
        log.append(_cmd(seq, kind, name, **more))
    return log


def _rows(frame, columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


@pytest.mark.parametrize("most", [yard.MOST_PER_CONTAINER, 30])
def test_batches_equal_one_fold(spark, tmp_path, most):
    log, dims = _log(), _dims(spark)
    whole = table(spark, "yard_commands", log)
    assert yard.busy_containers(whole, most) == (["BUSY0000001"] if most == 30 else [])
    job = YardStream(spark, str(tmp_path), *dims.values(), table(spark, "ops_yard_block", []))
    job.most_per_container = most
    for number, part in enumerate([log[:250] + log[:50] + log[249:250], log, []]):  # the second holds the first again
        job.apply_batch(table(spark, "yard_commands", part), number)

    validated = yard.validate(whole, *dims.values())
    folded = yard.fold(validated)
    rejects = yard.rejected(folded)
    assert _rows(job.snapshot(), yard.STATE_COLUMNS) == _rows(yard.container_state(validated), yard.STATE_COLUMNS)
    assert _rows(job.audit(), yard.LOG_COLUMNS) == _rows(yard.event_log(folded), yard.LOG_COLUMNS)
    assert _rows(job.rejects(), rejects.columns) == _rows(rejects, rejects.columns)


def test_master_and_outcomes_take_one_window(spark):
    validated = yard.validate(table(spark, "yard_commands", _log()), *_dims(spark).values())
    folded = yard.fold_with_state(validated, yard.container_state(validated))
    assert folded._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_a_busy_container_is_folded_by_ranges_in_the_same_pass(spark):
    dims, log = _dims(spark), _log()
    first, rest = (yard.validate(table(spark, "yard_commands", part), *dims.values()) for part in (log[:100], log[100:]))
    prior = yard.container_state(first)
    whole, ranged = yard.fold_with_state(rest, prior), yard.fold_with_state(rest, prior, ["BUSY0000001"], 30)
    assert _rows(ranged, whole.columns) == _rows(whole, whole.columns)
