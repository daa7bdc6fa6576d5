"""Repaired container numbers and period summaries against plain Python over whole tables."""

import bisect
import math
import os
from collections import defaultdict

from portwise.operators.yard import repair_numbers
from portwise.plans import jobs, publishing
from portwise.sources.warehouse import Warehouse


def test_replay_accepts_what_a_repaired_number_allows(spark, data_root):
    path = os.path.join(data_root, "odd")
    commands = Warehouse.open(spark, path).yard_commands
    numbers = {r.seq: r.container_number.upper() for r in commands.collect()}
    whole = {n.strip(" ") for n in numbers.values() if len(n.strip(" ")) == 11}

    def repaired(n):
        short = n.strip(" ")
        if len(n) == 11 or len(short) == 11:
            return n if len(n) == 11 else short
        fits = [w for w in whole if w.startswith(short)] if len(short) == 10 else []
        return fits[0] if len(fits) == 1 else n

    wanted = {seq: repaired(n) for seq, n in numbers.items()}
    assert {r.seq: r.container_number.upper() for r in repair_numbers(commands).collect()} == wanted
    before = {r.seq for r in jobs.rejected_commands(spark, path).collect()}
    found = publishing.replay_rejected_commands(spark, path).collect()
    assert {r.seq for r in found} == before and len(found) == len(before)
    assert all(r.container_number == wanted[r.seq] and r.accepted == (not r.reasons) for r in found)
    assert any(r.accepted for r in found) and not all(r.accepted for r in found)


def test_summaries_stay_within_their_error(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    wh = Warehouse.open(spark, path)
    log = jobs.container_event_log(spark, path).selectExpr("terminal_key", "container_number", "date(created_at) AS day").collect()
    calls = wh.fact_port_calls.selectExpr("terminal_key", "date(arrival_datetime) AS day", "double(turnaround_hours) AS h").collect()
    rows = publishing.period_summary_approx(spark, path).collect()
    assert len(rows) == 3 * wh.dim_terminal.count()
    seen, hours = defaultdict(set), defaultdict(list)
    for first, last in publishing.PERIODS:
        for r in log:
            if first <= r.day <= last:
                seen[first, last, r.terminal_key].add(r.container_number)
        for r in calls:
            if first <= r.day <= last and r.h is not None:
                hours[first, last, r.terminal_key].append(r.h)
    for row in rows:
        key = tuple(row[:3])
        n, of_calls = len(seen[key]), sorted(hours[key])
        assert abs(row.approx_containers - n) <= max(1, 0.05 * n) and row.calls == len(of_calls)
        for share, value in ((0.5, row.p50_turnaround_hours), (0.9, row.p90_turnaround_hours)):
            if not of_calls:
                assert value is None
                continue
            low, high = bisect.bisect_left(of_calls, value) + 1, bisect.bisect_right(of_calls, value)
            wanted, allowed = math.ceil(share * len(of_calls)), max(1, 0.01 * len(of_calls))
            assert low <= high and low - allowed <= wanted <= high + allowed
