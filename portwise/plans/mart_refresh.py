"""Keeps the nine marts current as calls and cargo are appended, without reading earlier facts again.

A batch is summed by the keys the marts group by, per month, and the sums are merged with those stored by
earlier batches. The marts are then computed from the sums, which grow with the number of key combinations
and not with the facts. Cargo whose call hasn't arrived waits in a table of its own; ids of calls are kept
to match later cargo. The sums, the marts and what waits are published together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import marts, staging
from ..sources import store
from ..sources.warehouse import Warehouse

MONTH = ["port_key", "year", "month", "is_delayed"]
CALL_KEYS = [*MONTH, "terminal_key", "carrier_key", "ship_size_class_key", "route_key"]
STAGED_KEYS = [*MONTH, "turnaround_band_id"]
CARGO_MEASURES = ["teu_count", "weight_tonnes", "cargo_value_usd", "is_hazardous"]
CARGO_KEYS = ["port_key", "terminal_key", "carrier_key", "ship_size_class_key", "route_key", "direction_key",
              "cargo_type_key", "date_key"]
PLACED_KEYS = ["port_key", "direction_key", "date_key"]
SHARE_KEYS = ["port_key", "carrier_key", "year"]
WAITING = ["port_call_id", *PLACED_KEYS, *CARGO_MEASURES]

#: Marts with one row per call, whose batches are appended; the others are replaced.
APPENDED = "mart_vessel_dwell_analysis"


def _sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every column but ``keys`` summed, in types that stay the same when sums are summed again."""
    kinds = {c: "decimal(28,2)" if t.startswith("decimal") else "long" for c, t in rows.dtypes if c not in keys}
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in kinds.items()])


def _call_sums(calls: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    counts = [f"n_{m}" for m in measures]
    return _sums(marts.counted(calls, measures).select(*keys, "n", *measures, *counts), keys)


def _first_of_month(cargo: DataFrame, wh: Warehouse) -> DataFrame:
    """Cargo dated to the first calendar day of its month; dates outside the calendar stay."""
    month = Window.partitionBy("year", "month")
    first = wh.calendar.select("date_key", F.min("date_key").over(month).alias("__first"))
    dated = cargo.join(F.broadcast(first), "date_key", "left")
    return dated.withColumn("date_key", F.coalesce("__first", "date_key")).drop("__first")


def _read(spark: SparkSession, root: str, log: dict[str, list[str]], name: str, appended: bool) -> DataFrame | None:
    """A stored table: its newest version, or all of them where batches are appended."""
    if name not in log:
        return None
    return spark.read.parquet(*[store.table_path(root, name, v) for v in (log[name] if appended else log[name][-1:])])


def _at_once(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Results of ``job`` for every item; the jobs are small and independent, so Spark runs them together."""
    with ThreadPoolExecutor(len(marts.MARTS)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A mart as of the last refresh; None before the first."""
    return _read(spark, root, store.versions(spark, root), name, name == APPENDED)


def refresh_marts(spark: SparkSession, root: str, wh: Warehouse, calls: DataFrame, cargo: DataFrame) -> DataFrame:
    """Take in a batch of calls and cargo and publish the marts over all batches at ``root`` so far.

    ``wh`` gives the dimensions. A call and its cargo may come in different batches, in either order.
    Returns ``table_name``, ``row_count`` and ``changed_rows``, the rows a mart didn't hold before.
    """
    log, version = store.versions(spark, root), store.new_version()
    written: dict[str, DataFrame] = {}

    def put(name: str, rows: DataFrame) -> DataFrame:
        written[name] = spark.read.schema(rows.schema).parquet(store.write_version(rows, root, name, version))
        return written[name]

    def merge(name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        before = _read(spark, root, log, name, False)
        return put(name, rows if before is None else _sums(before.unionByName(rows), keys))

    def with_earlier(name: str, rows: DataFrame) -> DataFrame:
        before = _read(spark, root, log, name, True)
        return rows if before is None else before.unionByName(rows)

    batch = wh.with_tables(fact_port_calls=calls, fact_cargo_movements=cargo)
    staged = staging.stg_port_calls(batch)
    cargo = _first_of_month(cargo, wh)

    # Cargo counts for staging and market share once its call is known.
    known = with_earlier("known_calls", put("known_calls", staged.select(
        "port_call_id", F.col("port_key").alias("call_port"), "carrier_key", F.expr("int(date_key div 10000)").alias("call_year"))))
    arrived = cargo.select(*WAITING)
    waited = _read(spark, root, log, "waiting_cargo", False)
    arrived = arrived if waited is None else waited.unionByName(arrived)
    matched = put("matched_cargo", arrived.join(known, "port_call_id", "left"))
    put("waiting_cargo", matched.where("call_port IS NULL").select(*WAITING))
    placed = matched.where("call_port IS NOT NULL")
    per_call = placed.groupBy("port_call_id", F.col("call_port").alias("port_key"), "carrier_key", F.col("call_year").alias("year")).agg(
        F.sum("teu_count").alias("teu"), F.sum("weight_tonnes").alias("weight"))
    served = _read(spark, root, log, "served_calls", True)
    new = per_call.select("port_call_id")
    new = put("served_calls", new if served is None else new.join(served, "port_call_id", "left_anti"))
    first_cargo = new.select("port_call_id", F.lit(1).alias("calls"))
    shares = per_call.join(first_cargo, "port_call_id", "left").select(*SHARE_KEYS, "teu", "weight", F.coalesce("calls", F.lit(0)).alias("calls"))

    cargo_sums = _sums(marts.counted(cargo).select(*CARGO_KEYS, "n", *CARGO_MEASURES), CARGO_KEYS)
    sums = {
        "fact_port_calls": ("call_sums", _call_sums(calls, CALL_KEYS, marts.CALL_MEASURES), CALL_KEYS),
        "fact_cargo_movements": ("cargo_sums", cargo_sums, CARGO_KEYS),
        "stg_port_calls": ("staged_call_sums", _call_sums(staged, STAGED_KEYS, marts.STAGED_CALL_MEASURES), STAGED_KEYS),
        "stg_cargo_movements": ("placed_cargo_sums", _sums(placed.select(*PLACED_KEYS, *CARGO_MEASURES), PLACED_KEYS), PLACED_KEYS),
        "shares": ("carrier_share_sums", _sums(shares, SHARE_KEYS), SHARE_KEYS),
    }
    merged = dict(zip(sums, _at_once(spark, lambda args: merge(*args), sums.values())))
    by_carrier = merged.pop("shares")
    summed = wh.with_tables(**merged)
    own = {APPENDED: lambda _: marts.mart_vessel_dwell_analysis(batch),
           "mart_carrier_market_share": lambda _: marts.carrier_shares(wh, by_carrier)}

    def refresh(name: str) -> tuple[str, int, int]:
        rows = put(name, own.get(name, marts.MARTS[name])(summed))
        held = _read(spark, root, log, name, name == APPENDED)
        if held is None:
            return name, rows.count(), rows.count()
        if name == APPENDED:
            return name, held.count() + rows.count(), rows.count()
        return name, rows.count(), rows.exceptAll(held).count()

    report = _at_once(spark, refresh, marts.MARTS)
    store.commit(spark, root, version, list(written))
    return spark.createDataFrame(report, "table_name string, row_count long, changed_rows long")
