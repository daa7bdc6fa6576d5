import csv
import os

import pytest
from pyspark.sql import functions as F
from portwise.sources import files, store
from portwise.sources.warehouse import Warehouse


def test_typed_csv_round_trip_keeps_rows_and_spaces(spark, sf001, tmp_path):
    wh = Warehouse.open(spark, sf001)
    for table in ("dim_port", "fact_port_calls", "dim_terminal"):
        src = wh.table(table)
        path = str(tmp_path / table)
        files.write_csv(src.select(*reversed(src.columns)), path)
        back = files.read_typed_csv(spark, path, table)
        expected = src.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                                for c, t in src.dtypes])
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert files.read_typed_csv(spark, str(tmp_path / "missing"), "dim_route") is None


def test_unparsable_value_fails_the_load(spark, tmp_path):
    path = tmp_path / "dim_route"
    path.mkdir()
    # Made-up rows for the test: the second transit time is not a number.
    (path / "part.csv").write_text(
        "route_key,route_code,route_name,trade_lane,origin_region,destination_region,avg_transit_days\n"
        "1,R1,Route,Lane,A,B,12\n2,R2,Route,Lane,A,B,twelve\n", encoding="utf-8")
    with pytest.raises(files.UnparsableValues):
        files.read_typed_csv(spark, str(path), "dim_route")


def test_a_file_without_line_breaks_in_fields_is_split(spark, tmp_path):
    rows = "".join(f"{i},R{i},Route,Lane,A,B,12\n" for i in range(500))
    (tmp_path / "routes.csv").write_text(
        "route_key,route_code,route_name,trade_lane,origin_region,destination_region,avg_transit_days\n" + rows, encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = [files.read_typed_csv(spark, str(tmp_path), "dim_route", line_breaks=b) for b in (True, False)]
        assert read[0].rdd.getNumPartitions() == 1 < read[1].rdd.getNumPartitions()
        assert [sorted(r.route_key for r in df.collect()) for df in read] == [list(range(500))] * 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_only_committed_versions_are_visible(spark, tmp_path):
    root = str(tmp_path / "store")
    first = store.publish(spark, root, {"t": spark.range(3)})
    store.write_version(spark.range(10), root, "t", store.new_version())  # written, never committed
    assert store.latest_version(spark, root, "t") == first
    assert store.read_latest(spark, root, "t").count() == 3
    assert os.path.isdir(store.table_path(root, "t", first))


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    # Made-up names for the test.
    names = ['a "q", b', "back\\slash", "two\nlines", 'ends with "', "plain"]
    columns = ["route_key", "route_code", "route_name", "trade_lane", "origin_region", "destination_region", "avg_transit_days"]
    rows = [(i, "R", name, "L", "A", "B", 1) for i, name in enumerate(names)]
    spark.createDataFrame(rows, columns).coalesce(1).createOrReplaceTempView("routes")
    files.write_csv(spark.table("routes"), str(tmp_path / "spark"))
    (tmp_path / "python").mkdir()
    with open(tmp_path / "python" / "part.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows([columns, *rows])
    for folder in ("spark", "python"):
        back = files.read_typed_csv(spark, str(tmp_path / folder), "dim_route").orderBy("route_key").collect()
        assert [r.route_name for r in back] == names
