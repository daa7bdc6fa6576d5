"""What corpus operators share: stored tables, Python workers, and connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwise.session import scratch_path, ship_package

#: Texts that Spark hands to a Python worker at once; both hold a whole batch in memory.
TEXTS_PER_BATCH = 200


def prepare_workers(spark: SparkSession) -> None:
    """Lets Python workers import this package and bounds the batches of texts they get in this session."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, which also cuts its lineage."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Every round takes the smallest label among the neighbours, then the label of that label, so long
    chains shorten by half. Minima are taken before the shuffle, so an id with very many links is no
    burden. No links give no rows.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("further"))
        found = stored(
            lower.join(jump, lower["label"] == jump["via"]).select("id", "old", F.least("label", "further").alias("label")),
            "labels",
        )
        labels = found.select("id", "label")
        if found.where("old <> label").isEmpty():
            return labels
