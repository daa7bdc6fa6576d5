"""Chains of changed keys: a key that became another, which was changed again, followed to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def follow_changes(changes: DataFrame) -> DataFrame:
    """``old_key``, ``new_key``, ``changes`` and ``in_cycle`` for every key that ``changes`` renames.

    ``changes`` holds pairs of old_key and new_key; of several for one old key the smallest new one counts.
    Every round doubles the number of changes followed, by joining the pairs with themselves, until no
    further key reaches an end. A key on a cycle, or leading into one, keeps its value after 0 changes.
    """
    checkpoint_root(changes.sparkSession)
    ahead = changes.where("old_key IS NOT NULL AND new_key IS NOT NULL").groupBy("old_key").agg(
        F.min("new_key").alias("new_key")).withColumns({"changes": F.lit(1).cast("long"), "open": F.lit(True)})
    left = None
    while True:
        further = ahead.select(F.col("old_key").alias("new_key"), F.col("new_key").alias("to"),
                               F.col("changes").alias("more"), F.col("open").alias("still"))
        ahead = ahead.join(further, "new_key", "left").select(
            "old_key", F.coalesce("to", "new_key").alias("new_key"),
            (F.col("changes") + F.coalesce("more", F.lit(0))).alias("changes"),
            (F.col("to").isNotNull() & F.col("still")).alias("open"),
        ).checkpoint()
        open_now = ahead.where("open").count()
        if open_now in (0, left):  # a chain with an end has keys at every distance from it
            break
        left = open_now
    return ahead.select(
        "old_key", F.when(F.col("open"), F.col("old_key")).otherwise(F.col("new_key")).alias("new_key"),
        F.when(F.col("open"), 0).otherwise(F.col("changes")).cast("int").alias("changes"), F.col("open").alias("in_cycle"),
    )


def carry_keys(child: DataFrame, followed: DataFrame, column: str) -> DataFrame:
    """``child`` with the final key in ``column``, as ``follow_changes`` gives it; all else stays."""
    final = followed.select(F.col("old_key").alias(column), F.col("new_key").alias("__final"))
    return child.join(final, column, "left").withColumn(column, F.coalesce("__final", column)).select(*child.columns)
