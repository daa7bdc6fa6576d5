"""Order-dependent operations that stay parallel when one key holds a large share of the rows.

A window partitioned by a key sends every row of that key to one task. Yard commands have such a
key (a stand-in container number for unreadable plates carries a tenth of all commands), so the
per-key running values here are computed in two levels instead:

1. rows are split into (key, bucket) groups, where a bucket is a fixed range of the ordering
   number, and the running value is computed inside each group by an ordinary window;
2. each group's last value is summarised (one row per group, a map-side aggregate), carried
   across the buckets of a key by a window over those few summary rows, and joined back.

A hot key is therefore spread over as many tasks as it has buckets, and no task ever holds more
than one bucket of one key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a bucket should hold on average; it bounds what one window task sorts for one key.
ROWS_PER_BUCKET = 1_000_000


def bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Width of an ordering-number range holding about ``rows_per_bucket`` rows (one small aggregate)."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if not stats or not stats["n"]:
        return 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(1, -(-span * rows_per_bucket // int(stats["n"])))


def bucket_of(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("long")


@dataclass(frozen=True)
class Carry:
    """A running value: ``value`` is NULL on rows that do not set it; ``inclusive`` lets a row see its own,
    and ``earliest`` keeps the first value instead of the latest."""

    name: str
    value: Column
    inclusive: bool = False
    earliest: bool = False

    @property
    def pick(self):
        return F.first if self.earliest else F.last


def carry_forward(df: DataFrame, key: str, order: str, bucket: str, carries: list[Carry],
                  before: DataFrame | None = None) -> DataFrame:
    """Add, per row, the latest (or earliest) non-NULL ``value`` of earlier rows of the same ``key`` by ``order``.

    ``order`` must be unique within ``key``. ``bucket`` must grow with ``order``. ``before`` gives values that
    keys had earlier: ``key``, a ``bucket`` below all others, and a column per carry under its name.
    """
    tmp = [f"__v_{c.name}" for c in carries]
    rows = df.select("*", *[c.value.alias(t) for c, t in zip(carries, tmp)])
    group = Window.partitionBy(key, bucket).orderBy(order)
    upto = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = group.rowsBetween(Window.unboundedPreceding, -1)
    # The running value up to each row; its value on a group's last row summarises the group. The
    # summary is aggregated from the window's output, which is already clustered by (key, bucket),
    # so the rows are shuffled once for both.
    local = rows.select(
        "*",
        *[c.pick(t, ignorenulls=True).over(upto).alias(f"{t}_upto") for c, t in zip(carries, tmp)],
        *[c.pick(t, ignorenulls=True).over(above).alias(f"{t}_before") for c, t in zip(carries, tmp)
          if not c.inclusive],
    )
    local = local.select(
        "*", *[F.col(f"{t}_upto" if c.inclusive else f"{t}_before").alias(f"{t}_local") for c, t in zip(carries, tmp)]
    )
    summaries = local.groupBy(key, bucket).agg(
        *[F.max_by(f"{t}_upto", F.col(order)).alias(f"{t}_last") for t in tmp]
    )
    if before is not None:
        summaries = summaries.unionByName(
            before.select(key, bucket, *[F.col(c.name).alias(f"{t}_last") for c, t in zip(carries, tmp)]))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried_in = summaries.select(
        key, bucket,
        *[c.pick(f"{t}_last", ignorenulls=True).over(earlier).alias(f"{t}_in") for c, t in zip(carries, tmp)]
    )
    return local.join(carried_in, [key, bucket], "left").select(
        *df.columns,
        *[F.coalesce(*[f"{t}_{x}" for x in (("in", "local") if c.earliest else ("local", "in"))]).alias(c.name)
          for c, t in zip(carries, tmp)],
    )


def global_row_number(df: DataFrame, order: str, width: int, name: str = "row_number") -> DataFrame:
    """1, 2, 3 ... over a global order without gathering all rows into one task.

    Rows are numbered within fixed ranges of ``order`` (buckets, spread over tasks), and each
    bucket is shifted by the number of rows in the buckets before it (a tiny aggregate).
    """
    bucketed = df.withColumn("__bucket", bucket_of(F.col(order), width))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    within = Window.partitionBy("__bucket").orderBy(order)
    return (
        bucketed.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.row_number().over(within)).cast("long"))
        .drop("__bucket", "__offset")
    )


def number_within(df: DataFrame, keys: list[str], order: str, name: str = "row_number", parts: int = 256) -> DataFrame:
    """1, 2, 3 ... within each group of ``keys``, where one group may hold a large share of the rows.

    Rows are numbered in ``parts`` parts of each group, told by a hash of ``order``, and shifted by the
    counts of the parts before; so the numbers have no gaps but don't follow ``order``, which must be
    unique. ``df`` is read twice. NULL keys form groups like others.
    """
    parted = df.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parted.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__n")).select(
        *[F.col(k).alias(f"__{k}") for k in keys], F.col("__part").alias("__of"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    within = Window.partitionBy(*keys, "__part").orderBy(order)
    return parted.withColumn("__row", F.row_number().over(within)).join(
        shifts, [F.col("__part") == F.col("__of"), *same]
    ).select(*df.columns, (F.col("__row") + F.col("__shift")).cast("long").alias(name))
