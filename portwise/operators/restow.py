"""Where containers stand in their stacks, and where misplaced ones could go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ordering
from ..schemas import GONE_STATUSES
from .yard import active_blocks, placement_violations, position

STACK = ["terminal_key", "current_block", "current_row", "current_bay"]
SLOT = ["terminal_key", "to_block", "to_row", "to_bay", "to_tier"]


def standing(state: DataFrame) -> DataFrame:
    """Containers that have a place in the yard and haven't left."""
    return state.where(F.col("current_block").isNotNull() & ~F.col("status").isin(*GONE_STATUSES))


def _held_at() -> Column:
    return position(F.col("current_block"), F.col("current_row"), F.col("current_bay"), F.col("current_tier"))


def stack_check(state: DataFrame) -> DataFrame:
    """For every container in the yard: those above it, those in its slot, and the empty tiers below it.

    Containers are first counted per tier, so a place that very many are said to share is one row.
    """
    here = standing(state)
    tiers = here.groupBy(*STACK, "current_tier").agg(F.count(F.lit(1)).alias("held"))
    upward = Window.partitionBy(*STACK).orderBy("current_tier")
    above = upward.rowsBetween(1, Window.unboundedFollowing)
    below = upward.rowsBetween(Window.unboundedPreceding, -1)
    counted = tiers.select(
        *STACK, "current_tier", F.coalesce(F.sum("held").over(above), F.lit(0)).alias("containers_above"),
        (F.col("held") - 1).alias("same_slot"),
        (F.col("current_tier") - 1 - F.count(F.lit(1)).over(below)).cast("long").alias("empty_below"),
    )
    return here.join(counted, [*STACK, "current_tier"]).select(
        "container_number", "terminal_key", _held_at().alias("position"), "containers_above", "same_slot", "empty_below"
    )


def _suited(is_reefer: Column, is_hazardous: Column) -> Column:
    """The use a container's block must have; NULL for one that would need two."""
    return (
        F.when(is_reefer & is_hazardous, F.lit(None)).when(is_reefer, "reefer").when(is_hazardous, "hazmat").otherwise("dry")
    )


def open_blocks(blocks: DataFrame, closed: DataFrame) -> DataFrame:
    """Blocks that take containers, with their ``use``: active, with a grid, and not in ``closed``.

    Of blocks with one terminal and code only that with the smallest id exists.
    """
    columns = ["is_active", "block_type", "row_count", "bay_count", "tier_count"]
    one = blocks.groupBy("terminal_key", "block_code").agg(F.min_by(F.struct(*columns), "yard_block_id").alias("b"))
    use = F.when(F.col("block_type").isin("import", "export"), "dry").otherwise(F.col("block_type"))
    return (
        active_blocks(one.select("terminal_key", "block_code", "b.*"))
        .where("row_count > 0 AND bay_count > 0 AND tier_count > 0")
        .where(F.col("block_type").isin("import", "export", "reefer", "hazmat"))
        .join(closed.select("terminal_key", "block_code"), ["terminal_key", "block_code"], "left_anti")
        .select("terminal_key", F.col("block_code").alias("to_block"), use.alias("use"), "row_count", "bay_count", "tier_count")
    )


def restow_plan(state: DataFrame, blocks: DataFrame, closed: DataFrame) -> DataFrame:
    """A free slot at its terminal for every misplaced container, for as many as slots allow.

    Slots are numbered from the ground up, stack by stack, and containers are numbered too; equal numbers
    of the same terminal and use belong together, so nothing is given twice and nothing hangs in the air.
    Numbers are made block by block and in ranges of containers, then shifted by the counts before them, so
    no task sees a whole terminal. Blocks whose slots nobody needs are never laid out. ``state`` is read
    several times and should be stored. ``closed`` names blocks (terminal_key, block_code) to keep out of.
    """
    wrong = placement_violations(state, blocks).select("container_number").distinct()
    misplaced = state.join(wrong, "container_number", "left_semi").select(
        "container_number", "terminal_key", _held_at().alias("from_position"),
        _suited(F.col("is_reefer"), F.col("is_hazardous")).alias("use"),
    )
    numbered = ordering.number_within(misplaced, ["terminal_key", "use"], "container_number", "number")
    needed = misplaced.groupBy("terminal_key", "use").agg(F.count(F.lit(1)).alias("needed"))

    usable = open_blocks(blocks, closed)
    taken = standing(state).select("terminal_key", *[F.col(f"current_{x}").alias(f"to_{x}") for x in ("block", "row", "bay", "tier")])
    inside = F.expr("to_row BETWEEN 1 AND row_count AND to_bay BETWEEN 1 AND bay_count AND to_tier BETWEEN 1 AND tier_count")
    held = taken.distinct().join(usable, ["terminal_key", "to_block"]).where(inside)
    full = held.groupBy("terminal_key", "to_block").agg(F.count(F.lit(1)).alias("held"))
    size = F.col("row_count").cast("long") * F.col("bay_count") * F.col("tier_count")
    earlier = Window.partitionBy("terminal_key", "use").orderBy("to_block").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (
        usable.join(full, ["terminal_key", "to_block"], "left")
        .withColumn("free", size - F.coalesce("held", F.lit(0)))
        .withColumn("before", F.coalesce(F.sum("free").over(earlier), F.lit(0)))
        .join(needed, ["terminal_key", "use"])
        .where("free > 0 AND before < needed")
    )
    span = lambda n: F.explode(F.sequence(F.lit(1), F.col(n)))
    slots = (
        wanted.select("*", span("row_count").alias("to_row")).select("*", span("bay_count").alias("to_bay"))
        .select("*", span("tier_count").alias("to_tier")).join(taken, SLOT, "left_anti")
    )
    in_block = Window.partitionBy("terminal_key", "to_block").orderBy("to_row", "to_bay", "to_tier")
    targets = slots.select(*SLOT, "use", (F.col("before") + F.row_number().over(in_block)).alias("number"))
    return numbered.join(targets, ["terminal_key", "use", "number"], "left").select(
        "container_number", "terminal_key", "from_position", "to_block", "to_row", "to_bay", "to_tier"
    )
