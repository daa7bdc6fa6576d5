from pyspark.sql import functions as F

from portwise.functions import bands


def test_band_edges(spark):
    t = spark.createDataFrame([("23.99",), ("24",), ("48",), ("72",), (None,)], "h string").select(
        F.col("h").cast("decimal(8,2)").alias("h"))
    got = t.select(bands.turnaround_band(F.col("h")), bands.turnaround_band_id(F.col("h"))).collect()
    assert [tuple(r) for r in got] == [("Fast (<24h)", 1), ("Normal (24-48h)", 2), ("Slow (48-72h)", 3),
                                       ("Very Slow (>72h)", 4), ("Very Slow (>72h)", 4)]
    w = spark.createDataFrame([("0",), ("6",), ("24",), ("24.01",)], "h string").select(
        F.col("h").cast("decimal(8,2)").alias("h"))
    assert [r[0] for r in w.select(bands.waiting_band(F.col("h"))).collect()] == [
        "No Wait", "Short (<6h)", "Medium (6-24h)", "Long (>24h)"]
    v = spark.createDataFrame([("100000",), ("1000000",), ("10000000",), ("99999.99",)], "v string").select(
        F.col("v").cast("decimal(15,2)").alias("v"))
    assert [r[0] for r in v.select(bands.value_tier(F.col("v"))).collect()] == [
        "Standard ($100k–$1M)", "Medium Value ($1M–$10M)", "High Value (≥$10M)", "Low Value (<$100k)"]
    k = spark.createDataFrame([(1,), (3,), (8,), (9,)], "k int")
    assert [r[0] for r in k.select(bands.cargo_family(F.col("k"))).collect()] == [
        "Container", "Reefer", "Hazardous", "Other"]
