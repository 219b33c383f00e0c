"""The model of repeat purchases: better than the base rate, blind to what comes later."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesmart.operators.materialise import materialise
from salesmart.plans import jobs
from salesmart.plans.repeat_purchase import repeat_purchase

DAY = 20250401


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return materialise(jobs.SalesModel(spark, os.path.join(data_dir, "sf0.1")).fact.select("customer_key", "sales_order_id", "order_date_key"))


def test_beats_the_base_rate_and_ignores_later_orders(spark, fact, tmp_path):
    fact.observe(Observation(), F.count("*").alias("rows")).count()  # a session that has observed metrics can still score
    scored = materialise(repeat_purchase(fact, str(tmp_path)))
    known = fact.where("customer_key IS NOT NULL")
    between = lambda first, last: known.where(F.col("order_date_key").between(first, last)).select("customer_key").distinct()
    customers, followed = between(0, DAY - 1), between(DAY, 20250629)
    assert scored.count() == customers.count() > 1000 and scored.join(customers, "customer_key", "left_anti").isEmpty()
    assert scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    old, recent = between(0, 20241231), between(20250101, DAY - 1)
    base_rate = old.join(recent, "customer_key").count() / old.count()
    outcome = scored.join(followed.withColumn("again", F.lit(1.0)), "customer_key", "left").fillna(0.0)
    model, base = outcome.select(F.avg((F.col("probability") - F.col("again")) ** 2), F.avg((F.lit(base_rate) - F.col("again")) ** 2)).first()
    assert model < 0.95 * base
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.model_error < report.base_rate_error

    again = repeat_purchase(fact.where(F.col("order_date_key") < DAY).union(customers.selectExpr("customer_key", "-1L", "20250402")), str(tmp_path))
    assert again.withColumnRenamed("probability", "p").join(scored, "customer_key").where("abs(p - probability) > 1e-9").isEmpty()


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, 5, 20250331), (None, 6, 20250101)], [(1, 0.5)])])
def test_nothing_to_learn_from(spark, tmp_path, rows, expected):
    fact = spark.createDataFrame(rows, "customer_key long, sales_order_id long, order_date_key int")
    assert [tuple(r) for r in repeat_purchase(fact, str(tmp_path)).collect()] == expected
