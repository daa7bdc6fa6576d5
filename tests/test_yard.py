import datetime as dt
import os
from decimal import Decimal

import pytest
from builders import table
from pyspark.sql import functions as F
from yard_model import replay

from portwise.functions import ordering
from portwise.operators import yard
from portwise.plans.jobs import validated_commands
from portwise.sources.warehouse import Warehouse

UTC = dt.timezone.utc


def _keys(wh):
    return ({r[0] for r in wh.dim_port.select("port_key").collect()},
            {r[0] for r in wh.dim_terminal.select("terminal_key").collect()},
            {r[0] for r in wh.dim_carrier.select("carrier_key").collect()},
            {r[0] for r in wh.fact_port_calls.select("port_call_id").collect()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("rows_per_bucket", [None, 200])
def test_fold_matches_sequential_model(spark, data_root, folder, rows_per_bucket):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    validated = validated_commands(wh).cache()
    width = None if rows_per_bucket is None else ordering.bucket_width(validated, "seq", rows_per_bucket)
    folded = yard.fold(validated, width=width).cache()
    state = {r.container_number: r.asDict() for r in yard.container_state(validated).collect()}
    log = sorted(tuple(r) for r in yard.event_log(folded).select(*yard.LOG_COLUMNS).collect())
    rejects = sorted((r.seq, r.kind, r.container_number, tuple(r.reasons)) for r in yard.rejected(folded).collect())
    m_state, m_log, m_rejects = replay([r.asDict() for r in wh.yard_commands.collect()], *_keys(wh))
    assert state == {k: {c: v.get(c) for c in yard.STATE_COLUMNS} for k, v in m_state.items()}
    assert log == sorted(tuple(r[c] for c in yard.LOG_COLUMNS) for r in m_log)
    assert rejects == sorted((r["seq"], r["kind"], r["container_number"], tuple(r["reasons"])) for r in m_rejects)


def _dims(spark):
    return dict(
        ports=table(spark, "dim_port", [dict(port_key=1, port_code="P", port_name="P", country_code="ES",
                                               country_name="S", region="R", continent="E", un_locode="U",
                                               latitude=Decimal("0"), longitude=Decimal("0"), port_type="H")]),
        terminals=table(spark, "dim_terminal", [dict(terminal_key=t, port_key=1, terminal_code=f"T{t}",
                                                     terminal_name=f"T{t}", terminal_type="C", berths=1,
                                                     max_draft_m=Decimal("1")) for t in (1, 2)]),
        carriers=table(spark, "dim_carrier", [dict(carrier_key=c, carrier_code=f"C{c}", carrier_name=f"C{c}",
                                                   hq_country="ES") for c in (1, 2)]),
        calls=table(spark, "fact_port_calls", []),
    )


def _cmd(seq, kind, cn="ABCU1234567", minute=0, **fields):
    # Made-up yard commands for the test.
    row = dict(seq=seq, kind=kind, container_number=cn, operator="op",
               received_at=dt.datetime(2024, 3, 1, 8, minute, tzinfo=UTC))
    row.update(fields)
    return row


def test_hand_written_cases(spark):
    gate = dict(iso_type_code="22G1", size_feet=20, port_key=1, cargo_value_usd=Decimal("5.00"))
    cmds = table(spark, "yard_commands", [
        _cmd(1, "move", to_block="A01", to_row=1, to_bay=1, to_tier=1),  # before any gate-in: rejected
        _cmd(2, "gate_in", terminal_key=1, carrier_key=1, **gate),
        _cmd(3, "move", to_block="A01", to_row=1, to_bay=2, to_tier=1, minute=1),
        _cmd(4, "gate_in", terminal_key=2, carrier_key=2, minute=2, **gate),  # terminal changes, carrier stays
        _cmd(5, "event", event_type="gate-out", minute=3,
             event_timestamp=dt.datetime(2024, 2, 1, tzinfo=UTC)),  # back-dated, arrives last
        _cmd(5, "event", event_type="gate-out", minute=3,
             event_timestamp=dt.datetime(2024, 2, 1, tzinfo=UTC)),  # a replayed copy
        _cmd(6, "event", cn="abcu1234567", event_type="Gate-Out", minute=4,
             event_timestamp=dt.datetime(2024, 3, 2, tzinfo=UTC)),  # mis-cased type: invalid
    ])
    validated = yard.validate(cmds, **_dims(spark))
    state = yard.container_state(validated).first()
    assert (state.terminal_key, state.carrier_key, state.status) == (2, 1, "departed")
    assert (state.current_block, state.current_bay) == ("A01", 2)
    folded = yard.fold(validated)
    rejected = {r.seq: list(r.reasons) for r in yard.rejected(folded).collect()}
    assert rejected == {1: ["not_gated_in"], 6: ["event_type"]}
    log = {r.event_id: r for r in yard.event_log(folded).collect()}
    assert sorted(log) == [2, 3, 4, 5]
    assert log[3].from_position is None and log[3].to_position == "A01:1:2:1" and log[3].terminal_key == 1
    assert log[5].terminal_key == 2


def test_merge_onto_prior_snapshot_equals_whole_fold(spark, data_root):
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.001"))
    cmds = wh.yard_commands
    split = cmds.approxQuantile("seq", [0.5], 0.0)[0]
    prior = yard.container_state(validated_commands(wh, cmds.where(F.col("seq") < split)))
    merged = yard.container_state(validated_commands(wh, cmds.where(F.col("seq") >= split)), prior)
    whole = yard.container_state(validated_commands(wh))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    log_whole = yard.event_log(yard.fold(validated_commands(wh)))
    log_split = yard.event_log(yard.fold(validated_commands(wh, cmds.where(F.col("seq") < split)))).unionByName(
        yard.event_log(yard.fold(validated_commands(wh, cmds.where(F.col("seq") >= split)), prior)))
    assert sorted(map(tuple, log_split.collect())) == sorted(map(tuple, log_whole.collect()))


def test_carry_forward_across_buckets(spark):
    rows = [("k", i, i if i % 3 == 0 else None) for i in range(1, 40)] + [("j", 5, 50)]
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    for width in (4, 1000):
        out = ordering.carry_forward(
            df.withColumn("b", ordering.bucket_of(F.col("seq"), width)), "key", "seq", "b",
            [ordering.Carry("before", F.col("v")), ordering.Carry("upto", F.col("v"), True)])
        got = {(r.key, r.seq): (r.before, r.upto) for r in out.collect()}
        for i in range(1, 40):
            last_before = max((x for x in range(3, i, 3)), default=None)
            last_upto = max((x for x in range(3, i + 1, 3)), default=None)
            assert got[("k", i)] == (last_before, last_upto)
        assert got[("j", 5)] == (None, 50)


def test_global_row_number(spark):
    df = spark.createDataFrame([(s,) for s in (5, 1, 99, 42, 7, 1000, 3)], "s long")
    got = {r.s: r.n for r in ordering.global_row_number(df, "s", 10, "n").collect()}
    assert got == {1: 1, 3: 2, 5: 3, 7: 4, 42: 5, 99: 6, 1000: 7}


def test_occupancy_and_placement(spark):
    blocks = table(spark, "ops_yard_block", [
        dict(yard_block_id=1, port_key=1, terminal_key=1, block_code="R01", row_count=2, bay_count=2, tier_count=1,
             block_type="reefer", is_active=None, created_at=dt.datetime(2024, 1, 1, tzinfo=UTC)),
        dict(yard_block_id=2, port_key=1, terminal_key=1, block_code="A01", row_count=0, bay_count=2, tier_count=1,
             block_type="import", is_active=True, created_at=dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ])
    state = spark.createDataFrame([
        ("C1", "in-yard", "R01", 1, 3, 1, 1, True, False),
        ("C2", "in-yard", "A01", 1, 1, 1, 1, True, True),
        ("C3", "loaded", "R01", 1, 1, 1, 1, False, False),
        ("C4", "at-quay", "Z09", 1, 1, 1, 1, False, False),
    ], "container_number string, status string, current_block string, current_row int, current_bay int, "
       "current_tier int, terminal_key int, is_reefer boolean, is_hazardous boolean")
    occ = {r.yard_block_id: (r.capacity, r.occupied, r.occupancy_pct) for r in yard.yard_occupancy(blocks, state).collect()}
    assert occ == {1: (4, 1, Decimal("25.0")), 2: (0, 1, None)}
    got = {(r.container_number, r.reason, r.yard_block_id) for r in yard.placement_violations(state, blocks).collect()}
    assert got == {("C1", "outside_grid", 1), ("C2", "reefer_not_in_reefer_block", 2),
                   ("C2", "hazardous_not_in_hazmat_block", 2), ("C2", "outside_grid", 2),
                   ("C4", "unknown_block", None)}


def test_event_history_keeps_newest(spark):
    log = spark.createDataFrame(
        [(i, "C1", dt.datetime(2024, 1, 1 + i % 20, tzinfo=UTC)) for i in range(60)],
        "event_id long, container_number string, event_timestamp timestamp")
    for c in ("event_type", "from_position", "to_position", "operator"):
        log = log.withColumn(c, F.lit(None).cast("string"))
    log = log.withColumn("port_call_id", F.lit(None).cast("long")).withColumn("created_at", F.col("event_timestamp"))
    top = yard.event_history(log, 5).orderBy("rank_in_history").collect()
    assert [r.event_id for r in top] == [59, 39, 19, 58, 38]


def _day(ts):
    return ts.astimezone(UTC).date()


def test_daily_occupancy_and_day_by_day_master_match_replays(spark, data_root, tmp_path):
    from portwise.plans import jobs, publishing

    path = os.path.join(data_root, "sf0.001")
    wh = Warehouse.open(spark, path)
    cmds = [r.asDict() for r in wh.yard_commands.collect()]
    keys = _keys(wh)
    days = sorted({_day(c["received_at"]) for c in cmds})
    active = [b.asDict() for b in wh.ops_yard_block.collect() if b["is_active"] is not False]
    daily = {(r.day, r.yard_block_id): r.occupied for r in jobs.daily_yard_occupancy(spark, path).collect()}
    assert len(daily) == ((days[-1] - days[0]).days + 1) * len(active)
    for day in (days[0], days[len(days) // 2], days[-1]):
        state, _, _ = replay([c for c in cmds if _day(c["received_at"]) <= day], *keys)
        for b in active:
            expected = sum(1 for s in state.values() if s["terminal_key"] == b["terminal_key"]
                           and s["current_block"] == b["block_code"] and s["status"] not in ("departed", "loaded"))
            assert daily[(day, b["yard_block_id"])] == expected
    counts = {r.day: (r.known_containers, r.in_terminal_containers)
              for r in publishing.incremental_container_state(spark, path, out=str(tmp_path / "daily")).collect()}
    state, by_day = {}, {}
    for c in cmds:
        by_day.setdefault(_day(c["received_at"]), []).append(c)
    day, seen = days[0], set()
    while day <= days[-1]:
        todo = [c for c in by_day.get(day, []) if c["seq"] not in seen]
        seen |= {c["seq"] for c in todo}
        state, _, _ = replay(todo, *keys, state=state)
        assert counts[day] == (len(state), sum(1 for s in state.values() if s["status"] not in ("departed", "loaded")))
        day += dt.timedelta(days=1)


def test_event_history_for_requested_numbers(spark):
    log = spark.createDataFrame(
        [(1, "C1", dt.datetime(2024, 1, 1, tzinfo=UTC)), (2, "C2", dt.datetime(2024, 1, 2, tzinfo=UTC))],
        "event_id long, container_number string, event_timestamp timestamp")
    for c in ("event_type", "from_position", "to_position", "operator"):
        log = log.withColumn(c, F.lit(None).cast("string"))
    log = log.withColumn("port_call_id", F.lit(None).cast("long")).withColumn("created_at", F.col("event_timestamp"))
    asked = spark.createDataFrame([("c2",), ("C9",)], "n string")
    assert [r.event_id for r in yard.event_history(log, 50, asked).collect()] == [2]


def test_running_values_start_from_earlier_ones(spark):
    rows = spark.createDataFrame([("a", 5, 0, None), ("a", 6, 0, "x"), ("b", 7, 0, None)], "k string, o long, b long, v string")
    before = spark.createDataFrame([("a", -1, "w"), ("c", -1, "z")], "k string, b long, last string")
    found = ordering.carry_forward(rows, "k", "o", "b", [ordering.Carry("last", F.col("v"))], before)
    assert sorted((r.o, r.last) for r in found.collect()) == [(5, "w"), (6, "w"), (7, None)]
