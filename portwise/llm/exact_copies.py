"""Groups of documents with identical texts, with the most copied texts dealt with apart.

A shuffle by digest sends all copies of a text to one task, which a text that makes up a third of a
corpus would overload. Misra-Gries counting (Spark's ``freqItems``) first names every digest with more
than a given share of all rows, and at most one over that share of them. Their rows are counted exactly;
the few texts that prove frequent are broadcast with their group's size and last id, which settles their
rows where they are. Only the other digests are shuffled, in groups that can't exceed the share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwise.llm.components import stored

#: A text with more than this share of all rows is never shuffled; its inverse bounds the broadcast rows.
FREQUENT_SHARE = 0.001


def exact_copies(docs: DataFrame, id_column: str, text: Column, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same bytes, told by SHA-256; NULL counts as empty. Of equal texts
    the row with the largest id is kept, and named by ``keep_id`` for all. Rows that repeat both id and
    text count one by one and are kept or dropped alike; a NULL id is less than any other. An empty
    table gives no rows.
    """
    digests = stored(
        docs.select(docs[f"`{id_column}`"].alias("doc_id"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_sha256")),
        "digests",
    )
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = digests.freqItems(["text_sha256"], frequent_share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = frequent_share * digests.count()
    winners = stored(
        digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*group)
        .where(F.col("group_size") > least),
        "frequent-texts",
    )
    settled = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    shuffled = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "*", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return settled.unionByName(shuffled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
