"""Marts refreshed batch by batch equal marts computed over all rows received, however rows are dealt out."""

import os
from collections import Counter

from pyspark.sql import functions as F

from portwise.operators import marts
from portwise.plans.mart_refresh import read_mart, refresh_marts
from portwise.sources.warehouse import Warehouse


def test_refreshed_marts_equal_a_full_rebuild(spark, data_root, tmp_path):
    wh = Warehouse.open(spark, os.path.join(data_root, "odd"))
    # Calls and cargo are dealt out apart, so cargo comes before, with and after its call.
    calls = wh.fact_port_calls.withColumn("b", F.pmod(F.xxhash64("port_call_id"), F.lit(3)))
    cargo = wh.fact_cargo_movements.withColumn("b", F.pmod(F.xxhash64("cargo_movement_id", F.lit(1)), F.lit(3)))
    held = {}
    for batch in range(3):
        part = [t.where(F.col("b") == batch).drop("b") for t in (calls, cargo)]
        report = {r.table_name: r for r in refresh_marts(spark, str(tmp_path), wh, *part).collect()}
        upto = wh.with_tables(fact_port_calls=calls.where(F.col("b") <= batch).drop("b"),
                              fact_cargo_movements=cargo.where(F.col("b") <= batch).drop("b"))
        for name in marts.MARTS:
            wanted = upto.mart(name).toPandas().astype(str)
            found = read_mart(spark, str(tmp_path), name)
            assert found.dtypes == upto.mart(name).dtypes, name
            found = found.toPandas().astype(str)
            order = list(wanted.columns)
            rows = lambda frame: Counter(frame[order].itertuples(index=False, name=None))
            assert rows(found) == rows(wanted), (batch, name)
            new = (rows(wanted) - held.get(name, Counter())).total()
            assert (report[name].row_count, report[name].changed_rows) == (len(wanted), new), (batch, name)
            held[name] = rows(wanted)
