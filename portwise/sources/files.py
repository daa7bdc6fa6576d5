"""File sources and sinks: typed CSV ingest, CSV export and partitioned fact layout."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES

# Text forms of timestamps in exported and ingested CSV files (microseconds kept).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_TZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# A quote inside a quoted field is doubled, as spreadsheets and most tools write it.
QUOTING = {"quote": '"', "escape": '"'}


class UnparsableValues(ValueError):
    """A CSV file holds values that do not parse as their column's declared type."""


def read_typed_csv(
    spark: SparkSession, path: str, table: str, check: bool = True, line_breaks: bool = True
) -> DataFrame | None:
    """Read a header CSV export of ``table`` into its declared types; None when the file is missing.

    Columns bind by header name, in any order; an empty field is NULL. Values are read as text and
    cast to the declared type; with ``check`` a value that does not parse fails the load (one
    aggregate over the file), whatever the session's ANSI setting. With ``line_breaks``
    quoted fields may hold line breaks, so one file is read by one task. Switch it off for files without
    such fields, and many tasks share a large file.
    """
    declared = TABLES[table]
    try:
        raw = (
            spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8")
            .option("mode", "FAILFAST").options(**QUOTING, multiLine=line_breaks).csv(path)
        )
        header = set(raw.columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    present = [c for c in declared if c.name in header]
    typed = raw.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in present])
    if check:
        bad = raw.select(*[
            F.count_if(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()).alias(c.name)
            for c in present
        ]).first()
        broken = {name: n for name, n in bad.asDict().items() if n}
        if broken:
            raise UnparsableValues(f"{table}: values that do not parse in columns {broken}")
    missing = [c for c in declared if c.name not in header]
    return typed.select(
        *[F.col(c.name) if c.name in header else F.lit(None).cast(c.dtype).alias(c.name) for c in declared]
    ) if missing else typed


def write_csv(df: DataFrame, path: str) -> None:
    """A UTF-8 header CSV folder; NULL written as an empty field, decimals in plain notation, text
    written exactly (leading and trailing spaces kept)."""
    (
        df.write.mode("overwrite").option("header", True).option("nullValue", "").option("encoding", "UTF-8")
        .options(**QUOTING).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_TZ_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV folder read back with every column as a string."""
    return spark.read.option("header", True).option("inferSchema", False).options(**QUOTING, multiLine=True).csv(path)


def write_partitioned_by_year(df: DataFrame, path: str, year: str, sort_by: list[str], partitions: int) -> None:
    """Write ``df`` partitioned by ``year``, each file sorted by ``sort_by``.

    Rows are range-partitioned on (year, *sort_by) so every task writes a contiguous slice of one
    or two years; a large year is spread over many tasks instead of one.
    """
    (
        df.repartitionByRange(partitions, year, *sort_by)
        .sortWithinPartitions(year, *sort_by)
        .write.mode("overwrite")
        .partitionBy(year)
        .parquet(path)
    )


def write_by_key(df: DataFrame, table: str, key: str, groups: int, mode: str = "error") -> DataFrame:
    """Save ``df`` as a catalog table in ``groups`` buckets of ``key``, each one sorted file, and read it back.

    Tables with the same number of groups join on ``key`` without a shuffle. ``mode`` append adds rows to
    a table of the same layout.
    """
    grouped = df.repartition(groups, key)  # as many tasks as buckets, each writing one file
    grouped.write.mode(mode).format("parquet").bucketBy(groups, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def group_of(key: str, groups: int) -> Column:
    """The bucket in which ``write_by_key`` puts a key."""
    return F.pmod(F.hash(key), F.lit(groups))
