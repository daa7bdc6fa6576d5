"""Structured Streaming over the yard command log.

Commands arrive as files in ``seq`` order; files that arrive together can be taken as one batch. Each
micro-batch is folded onto the container master published by the previous batch, in one pass that also gives
the new master. The batch's audit rows, reject rows, the new master and the refreshed block occupancy are
published as one version named after the batch id. That makes every batch idempotent: a batch replayed
after a failure rewrites its own version from the same prior state, so nothing is lost or written twice.
Rows whose seq is not above the highest seq already applied (replays of earlier rows) are dropped. A batch
without other rows publishes nothing.

No watermark is used: containers never expire and a back-dated event is still applied when it
arrives. The state a batch reads is the previous batch's snapshot, so the cost per batch grows
with the number of known containers, not with the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ordering
from ..operators import yard
from ..schemas import struct_type
from ..sources import store

SNAPSHOT, AUDIT, REJECTS, OCCUPANCY, PROGRESS = (
    "container_state", "container_event_log", "rejected_commands", "yard_occupancy", "progress"
)


def _version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


class YardStream:
    """The yard's streaming job: command files in, master / audit / rejects / occupancy out."""

    most_per_container = yard.MOST_PER_CONTAINER

    def __init__(self, spark: SparkSession, target: str, ports: DataFrame, terminals: DataFrame,
                 carriers: DataFrame, calls: DataFrame, blocks: DataFrame):
        self.spark = spark
        self.target = target
        self.ports, self.terminals, self.carriers, self.calls, self.blocks = ports, terminals, carriers, calls, blocks

    def _prior(self, version: str) -> tuple[DataFrame | None, int]:
        before = store.latest_version(self.spark, self.target, SNAPSHOT, before=version)
        if before is None:
            return None, -1
        state = self.spark.read.parquet(store.table_path(self.target, SNAPSHOT, before))
        hwm = self.spark.read.parquet(store.table_path(self.target, PROGRESS, before)).first()["max_seq"]
        return state, int(hwm)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch onto the previous snapshot and publish everything as one version."""
        conf, adaptive = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
        before = conf.get(adaptive)
        conf.set(adaptive, "true")  # streams turn it off, but a stored batch is a table like any other
        try:
            self._apply(batch, batch_id)
        finally:
            conf.set(adaptive, before)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        prior, hwm = self._prior(version)
        fresh = batch.where(F.col("seq") > F.lit(hwm))
        if prior is not None and fresh.isEmpty():
            return  # nothing new, so the last version stays the current one
        rows = self._stored(self._fold(fresh, prior), f"{self.target}/_work", "folded", version)
        folded = rows.where(~F.col("kind").eqNullSafe(yard.PRIOR)).drop("state")
        state = self._stored(rows.where("state IS NOT NULL").select("state.*"), self.target, SNAPSHOT, version)
        store.write_version(yard.event_log(folded), self.target, AUDIT, version)
        store.write_version(yard.rejected(folded), self.target, REJECTS, version)
        store.write_version(yard.yard_occupancy(self.blocks, state), self.target, OCCUPANCY, version)
        top = folded.agg(F.max("seq").alias("m")).first()["m"]
        max_seq = max(hwm, int(top)) if top is not None else hwm
        progress = self.spark.createDataFrame([(max_seq,)], "max_seq long")
        store.write_version(progress, self.target, PROGRESS, version)
        more = self.write_more(folded, version)
        store.commit(self.spark, self.target, version, [SNAPSHOT, AUDIT, REJECTS, OCCUPANCY, PROGRESS, *more])

    def _fold(self, fresh: DataFrame, prior: DataFrame | None) -> DataFrame:
        """Outcomes of the commands and the new master; busy containers are dealt over tasks by ranges of seq."""
        validated = yard.validate(fresh, self.ports, self.terminals, self.carriers, self.calls)
        busy = yard.busy_containers(fresh, self.most_per_container)
        width = ordering.bucket_width(fresh, "seq", self.most_per_container) if busy else 1
        return yard.fold_with_state(validated, prior, busy, width)

    def _stored(self, rows: DataFrame, root: str, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(store.write_version(rows, root, table, version))

    def write_more(self, folded: DataFrame, version: str) -> list[str]:
        """Write further tables of a batch, from the fold of all its commands, and name them."""
        return []

    def start(self, source: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
        """Start the stream over command files in ``source``; progress is kept in ``checkpoint``.

        With ``files_per_batch`` None a batch takes all files that are there, whose order then doesn't matter.
        """
        reader = self.spark.readStream.schema(struct_type("yard_commands"))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(source).writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    # Published tables.
    def appended(self, table: str) -> DataFrame:
        """The rows that all batches so far wrote to ``table``."""
        versions = store.committed(self.spark, self.target).where(F.col("table") == table).select("version")
        return self.spark.read.parquet(f"{self.target}/{table}").join(versions.distinct(), "version", "left_semi").drop(
            "version")

    def audit(self) -> DataFrame:
        """All audit rows appended so far."""
        return self.appended(AUDIT)

    def rejects(self) -> DataFrame:
        return self.appended(REJECTS)

    def snapshot(self) -> DataFrame | None:
        return store.read_latest(self.spark, self.target, SNAPSHOT)

    def occupancy(self) -> DataFrame | None:
        return store.read_latest(self.spark, self.target, OCCUPANCY)
