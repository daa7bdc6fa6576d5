"""Delay alerts on made-up calls that arrive in several files, out of order, twice, and around restarts."""

import datetime as dt

from builders import call, table, warehouse
from portwise.sources.warehouse import Warehouse
from portwise.streaming.call_alerts import delay_alerts, start_delay_alerts, stream_delay_alerts


def test_one_alert_per_call_after_restarts_and_repeats(spark, tmp_path):
    hours = ["72.00", "71.99", None, "100.00", "80.00", "90.00"]
    calls = [call(i, hours[i % 6], delayed=[1, 1, 0][i % 3], carrier_key=1 + i % 4) for i in range(60)]
    wh = warehouse(spark, calls, [])
    arriving = [calls[40:], calls[:20], calls[10:30], calls[:20], calls[30:40] * 2]
    for k, part in enumerate(arriving):
        table(spark, "fact_port_calls", part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/calls")
        if k in (1, 2, 4):  # the stream stops and starts again between files
            start_delay_alerts(spark, f"{tmp_path}/calls", f"{tmp_path}/alerts", f"{tmp_path}/progress", wh,
                               files_per_batch=1).awaitTermination()
    start_delay_alerts(spark, f"{tmp_path}/calls", f"{tmp_path}/alerts", f"{tmp_path}/progress", wh).awaitTermination()
    found = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/alerts").collect()))
    assert found == sorted(map(tuple, delay_alerts(wh.fact_port_calls, wh).collect()))
    assert [r[0] for r in found] == [i for i in range(60) if i % 3 < 2 and i % 6 in (0, 3, 4)]
    assert {r[4] for r in found} == {"Carrier One", "Carrier Two", None}
    assert found[0][5] == dt.datetime(2023, 3, 10, 9)


def test_a_table_without_calls_gives_no_alert(spark, tmp_path):
    tables = warehouse(spark, [], [])
    for name in ("fact_port_calls", "dim_port", "dim_terminal", "dim_vessel", "dim_carrier"):
        tables.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert Warehouse.open(spark, str(tmp_path)).fact_port_calls.isEmpty()
    assert stream_delay_alerts(spark, str(tmp_path)).count() == 0
