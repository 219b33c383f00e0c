import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.ranking import global_dense_rank, top_k_per_group


def test_bucketed_rank_equals_window_rank(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        net = None if i % 97 == 0 else Decimal(rng.choice([5, 10, 10, 20, 35, 35, 35]) * rng.randint(1, 40)) / 4
        orders = None if i % 89 == 0 else rng.randint(1, 5)
        rows.append((i, net, orders))
    df = spark.createDataFrame(rows, "id int, net decimal(29,4), orders bigint")
    got = global_dense_rank(df, [("net", True), ("orders", True)], "r", buckets=7)
    w = Window.orderBy(F.col("net").desc_nulls_last(), F.col("orders").desc_nulls_last())
    want = df.withColumn("r", F.dense_rank().over(w))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, i, i % 3) for g in range(3) for i in range(15)], "g int, id int, v int")
    got = top_k_per_group(df, ["g"], [("v", True), ("id", False)], 4).collect()
    assert len(got) == 12
    assert sorted((r["g"], r["position"], r["id"]) for r in got if r["g"] == 0)[:2] == [(0, 1, 2), (0, 2, 5)]
