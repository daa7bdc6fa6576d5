from decimal import Decimal

from pyspark.sql import functions as F

from portwise.functions.exact import div_round, mean


def test_div_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (-1, 2), (1, 2), (5, 0), (None, 3)], "n long, d long"
    )
    got = [r[0] for r in df.select(div_round(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67"), Decimal("-0.50"),
                   Decimal("0.50"), None, None]


def test_mean_is_not_rounded_twice(spark):
    # 100.99 over 20,199 rows is 0.0049997..., which a six-digit intermediate would turn into 0.01.
    rows = [("100.99",)] + [("0.00",)] * 20198
    df = spark.createDataFrame(rows, "x string").select(F.col("x").cast("decimal(8,2)").alias("x"))
    assert df.agg(mean(F.col("x"), 2)).first()[0] == Decimal("0.00")


def test_mean_of_rounded_values_ties_up(spark):
    df = spark.createDataFrame([("1.00",), ("1.01",)], "x string").select(F.col("x").cast("decimal(10,2)").alias("x"))
    assert df.agg(mean(F.col("x"), 2)).first()[0] == Decimal("1.01")
