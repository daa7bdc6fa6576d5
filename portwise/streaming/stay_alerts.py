"""Alerts on containers that stay too long, as yard commands stream in.

The clock is the log's own: a stay is too long once any command is received more than the limit after the
gate-in, and before the container leaves. Each batch publishes its alerts together with the containers
still staying and the clock, so a repeated batch or a restart neither loses an alert nor raises it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ordering
from ..operators import yard, yard_stays
from ..session import scratch_path
from ..sources import store
from ..sources.warehouse import Warehouse
from .yard_stream import YardStream

ALERTS, STAYING, CLOCK = "overstay_alerts", "staying", "clock"
LONGEST_STAY = dt.timedelta(days=7)


class StayAlerts(YardStream):
    """The yard's streaming job, which also raises one alert for each visit longer than ``limit``."""

    limit = LONGEST_STAY

    def write_more(self, folded: DataFrame, version: str) -> list[str]:
        width = ordering.bucket_width(folded, "seq")
        before = store.latest_version(self.spark, self.target, CLOCK, before=version)
        read = lambda table: self.spark.read.parquet(store.table_path(self.target, table, before))
        staying, clock = (read(STAYING), read(CLOCK).first()["latest"]) if before else (None, None)
        now = folded.agg(F.max(F.unix_micros("received_at"))).first()[0]
        now = max((t for t in (now, clock) if t is not None), default=None)

        at_departure = yard_stays.latest_received(folded, width, clock).withColumnRenamed("seq", "left_id")
        due = F.unix_micros("gate_in_at") + self.limit // dt.timedelta(microseconds=1)
        seen = F.when(F.col("left_id").isNull(), F.lit(now).cast("long")).otherwise(F.col("latest"))
        visits = yard_stays.visits(yard.event_log(folded), width, staying).join(at_departure, "left_id", "left").select(
            "*", F.timestamp_micros(due).alias("due_at"), (seen > due).alias("late")
        )
        visits = self.spark.read.parquet(store.write_version(visits, f"{self.target}/_work", "visits", version))
        tables = {
            ALERTS: visits.where("late and not alerted").select(
                "event_id", "container_number", "terminal_key", "gate_in_at", "due_at"
            ),
            STAYING: visits.where("left_id is null").select(
                "event_id", "container_number", "terminal_key", "gate_in_at", F.expr("alerted or late").alias("alerted")
            ),
            CLOCK: self.spark.createDataFrame([(now,)], "latest long"),
        }
        for name, rows in tables.items():
            store.write_version(rows, self.target, name, version)
        return list(tables)

    def alerts(self) -> DataFrame:
        """All alerts raised so far."""
        return self.appended(ALERTS)


def stream_overstay_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Streams the yard commands of a warehouse and returns the alert table, which later runs continue.

    All files that a run finds make one batch: a table's files needn't follow ``seq``, and each batch writes the
    master anew. Files added for a later run hold later commands.
    """
    out = out or scratch_path(spark, "overstay-alerts")
    wh = Warehouse.open(spark, path)
    job = StayAlerts(spark, f"{out}/yard", wh.dim_port, wh.dim_terminal, wh.dim_carrier, wh.fact_port_calls, wh.ops_yard_block)
    source = f"{wh.path}/yard_commands.parque[t]"  # a pattern, as a file alone can't be streamed
    job.start(source, f"{out}/progress", files_per_batch=None).awaitTermination()
    return job.alerts()
