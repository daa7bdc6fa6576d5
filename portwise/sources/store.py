"""Versioned tables with an all-or-nothing publish step, on plain Parquet folders.

Each write goes to a new version folder; readers only see versions named in the commit log,
which gets its entry after every table of the version has been written. A job that stops midway
leaves an unreferenced folder and the previous version stays current. Replaying a write with the
same version id (a retried stream batch) overwrites that version's folders before committing it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, table: str, version: str) -> str:
    return f"{root}/{table}/version={version}"


def write_version(df: DataFrame, root: str, table: str, version: str, partition_by: list[str] | None = None) -> str:
    path = table_path(root, table, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    """Record ``version`` as published for ``tables``; the single step that makes them visible."""
    record = spark.createDataFrame([(version, t, time.time()) for t in tables], "version string, table string, at double")
    record.coalesce(1).write.mode("overwrite").json(f"{root}/{COMMITS}/version={version}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None,
            partition_by: dict[str, list[str]] | None = None) -> str:
    """Write every table as ``version`` and then commit them together."""
    version = version or new_version()
    for name, df in tables.items():
        write_version(df, root, name, version, (partition_by or {}).get(name))
    commit(spark, root, version, list(tables))
    return version


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: (version, table); empty when nothing was ever committed."""
    try:
        return spark.read.schema("version string, table string, at double").json(f"{root}/{COMMITS}")
    except Exception as err:  # a missing folder means an empty log
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "version string, table string, at double")
        raise


def versions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Committed versions of every table, oldest first; one small read for jobs that open many tables."""
    found: dict[str, list[str]] = {}
    for row in committed(spark, root).select("table", "version").collect():
        found.setdefault(row["table"], []).append(row["version"])
    return {table: sorted(of_table) for table, of_table in found.items()}


def latest_version(spark: SparkSession, root: str, table: str, before: str | None = None) -> str | None:
    """Newest committed version of ``table`` (optionally only versions sorting before ``before``)."""
    log = committed(spark, root).where(F.col("table") == table)
    if before is not None:
        log = log.where(F.col("version") < before)
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_latest(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame | None:
    version = latest_version(spark, root, table)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, table, version))


def read_all(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of every committed version of ``table``; None when it has none."""
    versions = [r["version"] for r in committed(spark, root).where(F.col("table") == table).select("version").collect()]
    if not versions:
        return None
    return spark.read.option("basePath", f"{root}/{table}").parquet(
        *[table_path(root, table, v) for v in versions]
    ).drop("version")
