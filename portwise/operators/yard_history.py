"""Day-by-day views of the container master: end-of-day snapshots, occupancy and counts per day.

Recomputing the master once per day would cost days × log. Instead, each container's state is
computed only on the days it changes: commands are first reduced to one row per (container, day)
(a map-side aggregate), then running first/last values are taken over those few rows per
container. A day's figure is the sum of +1/-1 changes up to that day, so occupancy per block and
day is a running sum over a days × blocks grid whose size does not depend on the log.

Two fold orders are supported. ``seq`` gives the state of the log received up to the end of a day
(acceptance judged within that subset). ``day_then_seq`` applies each day's commands after all
earlier days, which is what a daily batch job that folds one day onto yesterday's snapshot does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import GONE_STATUSES
from ..functions.exact import pct
from .yard import EVENT_STATUS, GATE_IN, MOVE, PRIOR, _map, active_blocks, utc_day

SEQ, DAY_THEN_SEQ = "seq", "day_then_seq"


def _status_set() -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == GATE_IN, F.lit("on-terminal"))
        .when(kind == MOVE, F.lit("in-yard"))
        .when(kind == PRIOR, F.col("status"))
        .otherwise(F.try_element_at(_map(EVENT_STATUS), F.col("event_type")))
    )


def _order(order: str) -> Column:
    """Sort key of a command as a struct; structs compare field by field."""
    if order == SEQ:
        return F.struct(F.col("seq").alias("s"))
    return F.struct(F.col("day").alias("d"), F.col("seq").alias("s"))


def daily_states(validated: DataFrame, order: str = SEQ, prior: DataFrame | None = None,
                 prior_day=None) -> DataFrame:
    """One row per container and day on which it had valid commands, with its end-of-day state.

    ``prior`` (a snapshot) enters as one row per container on ``prior_day`` ordered before all
    commands. Columns: container_number, day, exists, the master columns, is_standing.
    """
    rows = validated.where(F.col("valid")).select(
        "seq", "kind", "container_number", "received_at", "iso_type_code", "size_feet", "port_key", "terminal_key",
        "carrier_key", "is_hazardous", "is_reefer", "cargo_value_usd", "to_block", "to_row", "to_bay", "to_tier",
        "event_type", F.lit(None).cast("string").alias("status"), utc_day(F.col("received_at")).alias("day"),
    )
    if prior is not None:
        rows = prior.select(
            F.lit(-1).cast("long").alias("seq"), F.lit(PRIOR).alias("kind"), "container_number",
            F.col("created_at").alias("received_at"), "iso_type_code", "size_feet", "port_key", "terminal_key",
            "carrier_key", "is_hazardous", "is_reefer", "cargo_value_usd",
            F.col("current_block").alias("to_block"), F.col("current_row").alias("to_row"),
            F.col("current_bay").alias("to_bay"), F.col("current_tier").alias("to_tier"),
            F.lit(None).cast("string").alias("event_type"), "status", F.lit(prior_day).cast("date").alias("day"),
        ).unionByName(rows)
    kind = F.col("kind")
    is_gate = kind.isin(GATE_IN, PRIOR)
    is_move = (kind == MOVE) | ((kind == PRIOR) & F.col("to_block").isNotNull())
    key = _order(order)
    gate_attrs = F.struct(
        key.alias("k"), "iso_type_code", "size_feet", "carrier_key",
        F.coalesce(F.col("is_hazardous"), F.lit(False)).alias("is_hazardous"),
        F.coalesce(F.col("is_reefer"), F.lit(False)).alias("is_reefer"),
        F.coalesce(F.col("cargo_value_usd"), F.lit(0).cast("decimal(15,2)")).alias("cargo_value_usd"),
        F.col("received_at").alias("created_at"),
    )
    per_day = rows.groupBy("container_number", "day").agg(
        F.min(F.when(is_gate, gate_attrs)).alias("first_gate"),
        F.max(F.when(is_gate, F.struct(key.alias("k"), "port_key", "terminal_key"))).alias("last_gate"),
        F.max(F.when(is_move, F.struct(key.alias("k"), "to_block", "to_row", "to_bay", "to_tier"))).alias("last_move"),
        F.max(F.struct(key.alias("k"), _status_set().alias("status"))).alias("last_cmd"),
    )
    upto = Window.partitionBy("container_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        "container_number", "day",
        F.min("first_gate").over(upto).alias("f"),
        F.max("last_gate").over(upto).alias("g"),
        F.max("last_move").over(upto).alias("m"),
        F.max("last_cmd").over(upto).alias("c"),
    )
    placed = F.col("m.k") >= F.col("f.k")
    exists = F.col("f").isNotNull()
    return running.select(
        "container_number", "day", exists.alias("exists"),
        F.col("f.iso_type_code").alias("iso_type_code"), F.col("f.size_feet").alias("size_feet"),
        F.when(exists, F.col("c.status")).alias("status"),
        F.when(placed, F.col("m.to_block")).alias("current_block"),
        F.when(placed, F.col("m.to_row")).alias("current_row"),
        F.when(placed, F.col("m.to_bay")).alias("current_bay"),
        F.when(placed, F.col("m.to_tier")).alias("current_tier"),
        F.col("g.port_key").alias("port_key"), F.col("g.terminal_key").alias("terminal_key"),
        F.lit(None).cast("int").alias("vessel_key"), F.col("f.carrier_key").alias("carrier_key"),
        F.col("f.is_hazardous").alias("is_hazardous"), F.col("f.is_reefer").alias("is_reefer"),
        F.col("f.cargo_value_usd").alias("cargo_value_usd"), F.col("f.created_at").alias("created_at"),
    ).withColumn(
        "is_standing", F.col("exists") & ~F.coalesce(F.col("status").isin(*GONE_STATUSES), F.lit(False))
    )


def day_range(commands: DataFrame) -> DataFrame:
    """One row: first and last UTC day of the command log."""
    day = utc_day(F.col("received_at"))
    return commands.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def _days(commands: DataFrame) -> DataFrame:
    return day_range(commands).select(F.explode(F.sequence("first_day", "last_day")).alias("day"))


def _changes(states: DataFrame, flag: str, keys: list[str]) -> DataFrame:
    """+1 when a container starts counting under ``keys`` and -1 on the day it stops."""
    nxt = Window.partitionBy("container_number").orderBy("day")
    spans = states.select(
        "container_number", "day", flag, *keys, F.lead("day").over(nxt).alias("until")
    ).where(F.col(flag))
    starts = spans.select(*keys, "day", F.lit(1).alias("delta"))
    stops = spans.where(F.col("until").isNotNull()).select(*keys, F.col("until").alias("day"), F.lit(-1).alias("delta"))
    return starts.unionByName(stops).groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))


def daily_yard_occupancy(commands: DataFrame, validated: DataFrame, blocks: DataFrame) -> DataFrame:
    """End-of-day occupancy of every active block for every day of the log."""
    states = daily_states(validated, SEQ).withColumn(
        "is_standing", F.col("is_standing") & F.col("current_block").isNotNull()
    ).withColumn("block_code", F.col("current_block"))
    deltas = _changes(states, "is_standing", ["terminal_key", "block_code"])
    # Every active block expanded by the days of the log: the grid is the size of the output.
    first_day, last_day = day_range(commands).first()
    grid = active_blocks(blocks).withColumn("day", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))))
    per_block = Window.partitionBy("yard_block_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    capacity = (F.col("row_count") * F.col("bay_count") * F.col("tier_count")).cast("int")
    occupied = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(per_block).cast("bigint")
    counted = grid.join(deltas, ["terminal_key", "block_code", "day"], "left").select(
        "day", "yard_block_id", "terminal_key", "block_code", capacity.alias("capacity"), occupied.alias("occupied")
    )
    return counted.select(
        "*", F.when(F.col("capacity") != 0, pct(F.col("occupied"), F.col("capacity"), 1, precision=10))
        .alias("occupancy_pct")
    )


def daily_container_counts(commands: DataFrame, states: DataFrame) -> DataFrame:
    """Per day: containers known to the master and containers still in the terminal."""
    first_days = states.where("exists").groupBy("container_number").agg(F.min("day").alias("day"))
    known = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_known"))
    standing = _changes(states, "is_standing", [])
    cumulative = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _days(commands)
        .join(known, "day", "left")
        .join(standing, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce(F.col("new_known"), F.lit(0))).over(cumulative).cast("bigint").alias("known_containers"),
            F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(cumulative).cast("bigint").alias("in_terminal_containers"),
        )
    )
