"""Alerts on vessel calls as they stream in.

Calls arrive as files in any order. Those that deserve an alert are few; only their ids are kept in
Spark's state store, so a call that arrives again raises no second alert. The file sink and the
checkpoint write each micro-batch once, also when it is repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import struct_type
from ..session import scratch_path
from ..sources.warehouse import Warehouse

VERY_SLOW_HOURS = 72


def delay_alerts(calls: DataFrame, wh: Warehouse, threshold: int = VERY_SLOW_HOURS) -> DataFrame:
    """One alert per delayed call with a turnaround of at least ``threshold`` hours.

    Works on a stream of calls and on a table alike. Names are NULL where a key has no dimension row.
    There is no watermark: a call may arrive again at any later time.
    """
    slow = calls.where((F.col("is_delayed") == 1) & (F.col("turnaround_hours") >= threshold))
    return (
        slow.join(wh.dim_port.select("port_key", "port_name"), "port_key", "left")
        .join(wh.dim_terminal.select("terminal_key", "terminal_name"), "terminal_key", "left")
        .join(wh.dim_vessel.select("vessel_key", "vessel_name"), "vessel_key", "left")
        .join(wh.dim_carrier.select("carrier_key", "carrier_name"), "carrier_key", "left")
        .dropDuplicates(["port_call_id"])
        .select("port_call_id", "port_name", "terminal_name", "vessel_name", "carrier_name", "departure_datetime",
                "turnaround_hours", "delay_hours")
    )


def start_delay_alerts(
    spark: SparkSession, source: str, alerts: str, checkpoint: str, wh: Warehouse, threshold: int = VERY_SLOW_HOURS,
    files_per_batch: int = 64, available_now: bool = True,
) -> StreamingQuery:
    """Appends alerts on the call files in ``source`` to the table at ``alerts``, going on from ``checkpoint``.

    With ``available_now`` the stream ends when all files present have been read.
    """
    calls = spark.readStream.schema(struct_type("fact_port_calls")).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = delay_alerts(calls, wh, threshold).writeStream.format("parquet").option("path", alerts)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_delay_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Streams the call table of a warehouse and returns the alert table, which later runs continue."""
    out = out or scratch_path(spark, "delay-alerts")
    wh = Warehouse.open(spark, path)
    source = f"{wh.path}/fact_port_calls.parque[t]"  # streams read a single file only by a pattern
    start_delay_alerts(spark, source, f"{out}/alerts", f"{out}/progress", wh).awaitTermination()
    return spark.read.schema(delay_alerts(wh.fact_port_calls, wh).schema).parquet(f"{out}/alerts")
