"""Maintenance reservations of yard blocks: acceptance, surrogate keys, activity and conflicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ordering
from ..functions.exact import div_round
from .yard import utc_day

RESERVATION_COLUMNS = [
    "maintenance_id", "request_seq", "block_code", "terminal_key", "start_time", "end_time", "reason", "operator",
    "is_active", "created_at",
]


def _length_ok(col: str, lo: int, hi: int):
    """Non-NULL with a length between ``lo`` and ``hi`` characters."""
    return F.coalesce(F.length(col).between(lo, hi), F.lit(False))


def accepted_requests(requests: DataFrame, terminals: DataFrame) -> DataFrame:
    """Requests that pass the request rules; overlapping windows and unknown blocks are allowed."""
    known = terminals.select("terminal_key").distinct()
    ok = (
        _length_ok("block_code", 1, 10)
        & (F.col("terminal_key") > 0)
        & F.coalesce(F.col("end_time") > F.col("start_time"), F.lit(False))
        & _length_ok("reason", 1, 255)
        & _length_ok("operator", 1, 100)
    )
    return requests.join(known, "terminal_key", "left_semi").where(ok)


def assign_surrogate_keys(
    rows: DataFrame, order: str, key: str, existing_max: int = 0, width: int | None = None
) -> DataFrame:
    """Give rows increasing keys ``existing_max + 1, + 2, ...`` in ``order``, without gaps.

    Numbering runs per range of ``order`` in parallel and is shifted by the counts of earlier
    ranges, so no single task sees all rows.
    """
    if width is None:
        width = ordering.bucket_width(rows, order)
    numbered = ordering.global_row_number(rows, order, width, "__n")
    return numbered.withColumn(key, (F.col("__n") + F.lit(existing_max)).cast("long")).drop("__n")


def reserve_maintenance(requests: DataFrame, terminals: DataFrame, existing_max_id: int = 0) -> DataFrame:
    """Accepted requests as active reservations with maintenance ids in request order."""
    keyed = assign_surrogate_keys(accepted_requests(requests, terminals), "request_seq", "maintenance_id",
                                  existing_max_id)
    return keyed.select(
        "maintenance_id", "request_seq", "block_code", "terminal_key", "start_time", "end_time", "reason",
        "operator", F.lit(True).alias("is_active"), F.col("received_at").alias("created_at"),
    )


def active_maintenance(reservations: DataFrame, as_of: dt.datetime | Column, terminal_key: int | None = None) -> DataFrame:
    """Reservations active at ``as_of``; both window ends count as inside."""
    at = F.lit(as_of)
    active = reservations.where(F.col("is_active") & (F.col("start_time") <= at) & (at <= F.col("end_time")))
    if terminal_key is not None:
        active = active.where(F.col("terminal_key") == terminal_key)
    return active.select(
        "maintenance_id", "block_code", "terminal_key", "start_time", "end_time", "reason", "operator", "is_active",
        "created_at",
    ).orderBy("terminal_key", "start_time", "maintenance_id")


def merge_windows(windows: DataFrame, keys: list[str], start: str, end: str, count: str) -> DataFrame:
    """Windows of the same ``keys`` that overlap or touch, joined into one; ``count`` says how many it holds.

    Windows are first merged among those that start in the same month, then what is left of them is
    merged again, so a key with very many windows is spread over tasks.
    """
    month = F.date_trunc("month", F.col(start))
    rows = windows.select(*keys, start, end, F.lit(1).alias(count), month.alias("__month"))
    for group in ([*keys, "__month"], keys):
        by_start = Window.partitionBy(*group).orderBy(start, end)
        reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col(start) > reached, F.lit(True)).cast("int")
        rows = rows.withColumn("__begins", begins).withColumn("__joined", F.sum("__begins").over(
            by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        rows = rows.groupBy(*group, "__joined").agg(
            F.min(start).alias(start), F.max(end).alias(end), F.sum(count).alias(count)
        ).drop("__joined")
    return rows


def block_closures(reservations: DataFrame) -> DataFrame:
    """The continuous periods for which reservations close each yard block."""
    closed = merge_windows(reservations, ["terminal_key", "block_code"], "start_time", "end_time", "reservations")
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return closed.select(
        "terminal_key", "block_code", F.col("start_time").alias("closed_from"), F.col("end_time").alias("closed_to"),
        "reservations", div_round(micros, F.lit(3_600_000_000), 2, precision=14).alias("closed_hours"),
    )


def maintenance_conflicts(
    moves: DataFrame, reservations: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Accepted moves into a block while one of its reservations was active (a range join).

    Each reservation is expanded to the UTC days it spans, and moves join on terminal, block and
    the day of the move; the exact time test then runs on the few candidates. A move matches a
    reservation on exactly one day, so no pair is reported twice, and a busy block is spread over
    as many join keys as it has days. ``first_day`` and ``last_day`` bound the days of the moves where
    given, so a reservation without a sensible end adds no more rows than there are such days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    starts, ends = utc_day(F.col("start_time")), utc_day(F.col("end_time"))
    res = reservations.where(F.col("is_active") & F.coalesce((starts <= last) & (ends >= first), F.lit(True))).select(
        "maintenance_id", "terminal_key", F.col("block_code").alias("to_block"), "start_time", "end_time",
        F.explode(F.sequence(F.greatest(starts, first), F.least(ends, last))).alias("_day"),
    )
    mv = moves.select("seq", "container_number", "terminal_key", "to_block", "move_time",
                      utc_day(F.col("move_time")).alias("_day"))
    return mv.join(res, ["terminal_key", "to_block", "_day"]).where(
        (F.col("start_time") <= F.col("move_time")) & (F.col("move_time") <= F.col("end_time"))
    ).select("seq", "container_number", "terminal_key", "to_block", "move_time", "maintenance_id", "start_time",
             "end_time")
