"""Daily summaries per terminal, small enough to keep, that answer for any period without the rows behind them.

Distinct containers and turnaround percentiles can't be added up from daily figures. Each day keeps a
sketch of each instead (HyperLogLog and KLL), and the sketches of a period's days are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .yard import utc_day

#: Relative error of counts about 0.8 %, error of ranks about 0.2 %.
HLL_SIZE, KLL_SIZE = 14, 2000


def daily_containers(log: DataFrame) -> DataFrame:
    """A sketch of the containers in the audit log per terminal and UTC day."""
    return log.groupBy("terminal_key", utc_day(F.col("created_at")).alias("day")).agg(
        F.hll_sketch_agg("container_number", HLL_SIZE).alias("containers"))


def daily_turnarounds(calls: DataFrame) -> DataFrame:
    """The number of calls with a known turnaround and a sketch of their hours, per terminal and arrival day."""
    known = calls.where(F.col("turnaround_hours").isNotNull())
    return known.groupBy("terminal_key", F.to_date("arrival_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.kll_sketch_agg_double(F.col("turnaround_hours").cast("double"), KLL_SIZE).alias("hours"))


def period_summary(
    containers: DataFrame, turnarounds: DataFrame, terminals: DataFrame, periods: list[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Distinct containers, calls and turnaround percentiles per period (both days included) and terminal."""
    spans = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    keys = ["first_day", "last_day", "terminal_key"]
    of_periods = lambda days: days.select("*", F.explode(F.filter(spans, lambda p: F.col("day").between(p["first_day"], p["last_day"])))
                                          .alias("p")).select("*", "p.*").groupBy(*keys)
    seen = of_periods(containers).agg(F.hll_sketch_estimate(F.hll_union_agg("containers")).alias("approx_containers"))
    hours = of_periods(turnarounds).agg(F.sum("calls").alias("calls"), F.kll_merge_agg_double("hours", KLL_SIZE).alias("hours"))
    grid = terminals.select("terminal_key", F.explode(spans).alias("p")).select("p.*", "terminal_key")
    percentile = lambda rank, name: F.when(F.col("hours").isNotNull(), F.kll_sketch_get_quantile_double("hours", F.lit(rank))).alias(name)
    return grid.join(seen, keys, "left").join(hours, keys, "left").select(
        *keys, F.coalesce("approx_containers", F.lit(0)).alias("approx_containers"), F.coalesce("calls", F.lit(0)).alias("calls"),
        percentile(0.5, "p50_turnaround_hours"), percentile(0.9, "p90_turnaround_hours"),
    )
