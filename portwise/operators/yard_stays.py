"""How long containers stay, in a yard block and on a terminal, and how the yard log matches the cargo.

All read the fold of the command log (:func:`portwise.operators.yard.fold`) or its audit rows. Values from earlier
commands are carried forward per range of ``seq``, so a container number with a large share of the log
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ordering
from ..functions.exact import div_round
from . import yard

DEPARTURES = ("load", "gate-out")
MICROS_PER_HOUR = 3_600_000_000


def _after(rows: DataFrame, name: str, value: Column, width: int) -> DataFrame:
    """``rows`` with the latest non-NULL ``value`` of the container's earlier rows."""
    bucketed = rows.withColumn("_bucket", ordering.bucket_of(F.col("seq"), width))
    return ordering.carry_forward(bucketed, "container_number", "seq", "_bucket", [ordering.Carry(name, value)])


def _accepted(folded: DataFrame) -> DataFrame:
    """Accepted commands with the microsecond that each happened at."""
    is_event = F.col("kind") == yard.EVENT
    at = F.when(is_event, F.col("event_timestamp")).otherwise(F.col("received_at"))
    return folded.where("accepted").select(
        "seq", "container_number", F.col("terminal_at").alias("terminal_key"), "to_block", F.unix_micros(at).alias("at"),
        (F.col("kind") == yard.MOVE).alias("is_move"),
        (is_event & F.col("event_type").isin(*DEPARTURES)).alias("departs"),
        ((F.col("kind") == yard.GATE_IN) | (is_event & (F.col("event_type") == "gate-in"))).alias("enters"),
    )


def block_dwell_times(folded: DataFrame, width: int) -> DataFrame:
    """Stays and hours of each container in each block; the next move, load or gate-out ends a stay."""
    turns = _accepted(folded).where("is_move or departs")
    turns = _after(turns, "left", F.struct("is_move", "terminal_key", "to_block", "at"), width)
    none = F.lit(None).cast("long")
    begun = F.struct("terminal_key", F.col("to_block").alias("block_code"), none.alias("micros"), F.lit(1).alias("open"))
    ended = F.struct(
        F.col("left.terminal_key").alias("terminal_key"), F.col("left.to_block").alias("block_code"),
        F.greatest(F.col("at") - F.col("left.at"), F.lit(0)).alias("micros"), F.lit(-1).alias("open"),
    )
    changes = F.array_compact(F.array(F.when(F.col("is_move"), begun), F.when(F.col("left.is_move"), ended)))
    return (
        turns.select("container_number", F.explode(changes).alias("c"))
        .groupBy("container_number", "c.terminal_key", "c.block_code")
        .agg(
            F.count_if(F.col("c.open") == 1).alias("moves_in"),
            div_round(F.sum("c.micros"), F.lit(MICROS_PER_HOUR), 2, precision=14).alias("dwell_hours"),
            (F.sum("c.open") > 0).alias("still_there"),
        )
    )


def container_dwell_days(folded: DataFrame, width: int) -> DataFrame:
    """Days from gate-in to departure, per terminal and month of the departure.

    All rows after one departure up to the next make one possible visit, named by the earlier one.
    """
    ends = _accepted(folded).where("enters or departs")
    ends = _after(ends, "since", F.when(F.col("departs"), F.col("seq")), width)
    departure = F.when(F.col("departs"), F.struct("terminal_key", "at"))
    visits = ends.groupBy("container_number", "since").agg(
        F.min_by("at", F.when(F.col("enters"), F.col("seq"))).alias("entered"), F.max(departure).alias("left")
    )
    day = yard.utc_day(F.timestamp_micros("left.at"))
    micros, per_day = F.col("left.at") - F.col("entered"), F.lit(24 * MICROS_PER_HOUR)
    return (
        visits.where(micros >= 0)
        .groupBy("left.terminal_key", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            div_round(F.sum(micros), F.count(F.lit(1)) * per_day, 2, precision=10).alias("avg_dwell_days"),
            div_round(F.max(micros), per_day, 2, precision=10).alias("max_dwell_days"),
        )
    )


def visits(log: DataFrame, width: int, staying: DataFrame | None = None) -> DataFrame:
    """Each container's visits from gate-in to the next load or gate-out, in the order of the audit rows.

    ``event_id``, ``terminal_key`` and ``gate_in_at`` are those of the gate-in, and ``left_id`` is the
    ``event_id`` of the departure, NULL for a container that is still there. ``staying`` holds visits, without
    ``left_id``, that began before the log. ``alerted`` is theirs, and false for other visits.
    """
    turns = log.where(F.col("event_type").isin("gate-in", *DEPARTURES)).select(
        F.col("event_id").alias("seq"), "container_number", "terminal_key", F.col("created_at").alias("gate_in_at"),
        F.col("event_type").isin(*DEPARTURES).alias("departs"), F.lit(False).alias("alerted"),
    )
    if staying is not None:
        turns = turns.unionByName(staying.withColumnRenamed("event_id", "seq").withColumn("departs", F.lit(False)))
    turns = _after(turns, "since", F.when(F.col("departs"), F.col("seq")), width)
    entry = F.struct(F.col("seq").alias("event_id"), "terminal_key", "gate_in_at", "alerted")
    return (
        turns.groupBy("container_number", "since")
        .agg(F.min_by(entry, F.when(~F.col("departs"), F.col("seq"))).alias("entry"),
             F.max(F.when(F.col("departs"), F.col("seq"))).alias("left_id"))
        .where("entry is not null").select("container_number", "entry.*", "left_id")
    )


def latest_received(cmds: DataFrame, width: int, earlier: int | None = None) -> DataFrame:
    """Per ``seq``, the latest time in microseconds at which any command up to it was received, or ``earlier``."""
    rows = cmds.select("seq", F.unix_micros("received_at").alias("at"), ordering.bucket_of(F.col("seq"), width).alias("bucket"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = rows.groupBy("bucket").agg(F.max("at").alias("top")).select("bucket", F.max("top").over(before).alias("before"))
    upto = Window.partitionBy("bucket").orderBy("seq").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("upto", F.max("at").over(upto)).dropDuplicates(["bucket", "seq"]).join(F.broadcast(starts), "bucket")
        .select("seq", F.greatest("upto", "before", F.lit(earlier).cast("long")).alias("latest"))
    )


def call_yard_reconcile(calls: DataFrame, cargo: DataFrame, log: DataFrame, log_start: DataFrame) -> DataFrame:
    """Each call's cargo records beside the containers that the yard log discharged or loaded for it.

    ``log_start`` has one row with ``first_received``; earlier calls have no yard log to compare with.
    """
    handled = log.where(F.col("port_call_id").isNotNull() & F.col("event_type").isin("discharge", "load"))
    containers = handled.groupBy("port_call_id", "event_type", "container_number").agg(F.lit(1)).groupBy(
        "port_call_id").agg(F.count_if(F.col("event_type") == "discharge").alias("discharged"),
                            F.count_if(F.col("event_type") == "load").alias("loaded"))
    batches = cargo.groupBy("port_call_id").agg(F.count(F.lit(1)).alias("batches"), F.sum("teu_count").alias("teu"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    arrival = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("arrival_datetime"))
    known = (
        calls.select("port_call_id", arrival.alias("arrival"))
        .join(containers, "port_call_id", "left").join(batches, "port_call_id", "left")
        .join(F.broadcast(log_start))  # one row
        .select("port_call_id", zero("discharged").alias("discharged_containers"),
                zero("loaded").alias("loaded_containers"), zero("batches").alias("cargo_batches"),
                zero("teu").alias("total_teu"), (F.col("arrival") >= F.unix_micros("first_received")).alias("logged"))
    )
    in_yard = (F.col("discharged_containers") > 0) | (F.col("loaded_containers") > 0)
    return known.select(
        "*",
        F.when(in_yard & (F.col("cargo_batches") == 0), F.lit("no_cargo"))
        .when(~in_yard & (F.col("total_teu") > 0) & F.col("logged"), F.lit("no_yard_events")).alias("finding"),
    ).drop("logged")
