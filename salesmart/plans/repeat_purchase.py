"""How likely each customer is to order again soon, learnt from past orders.

Training looks back from past dates: what was known about a customer then, and whether an
order followed within the horizon.  All horizons end before the date that is scored,
so nothing later can influence a probability.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialise import materialise
from ..session import new_run_dir
from .jobs import SalesModel
from .model import key_date

c = F.col
HORIZON_DAYS = 90
PAST_DATES = 6  # one horizon apart; the seasons of a year and a half
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ("since_last", "since_first", "orders", "order_days", *(f"last_{n}" for n in RECENT_DAYS))


def order_days(fact: DataFrame, before: dt.date) -> DataFrame:
    """One row per order of a known customer before a date: ``customer_key`` and ``day``."""
    orders = fact.where(c("customer_key").isNotNull() & (c("order_date_key") < int(before.strftime("%Y%m%d"))))
    return orders.select("customer_key", "sales_order_id", "order_date_key").distinct().select("customer_key", key_date("order_date_key").alias("day"))


def customers_as_of(orders: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was known at each date about every customer with an earlier order, and whether one followed (``again``)."""
    dated = orders.select("*", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    ago = F.date_diff("as_of", "day")
    known = F.when(ago > 0, ago)
    log = lambda column: F.log1p(column.cast("double"))
    rows = dated.groupBy("as_of", "customer_key").agg(
        log(F.min(known)).alias("since_last"), log(F.max(known)).alias("since_first"), log(F.count(known)).alias("orders"),
        log(F.count_distinct(known)).alias("order_days"),
        *(log(F.count_if(known <= n)).alias(f"last_{n}") for n in RECENT_DAYS),
        F.max(F.when((ago <= 0) & (ago > -HORIZON_DAYS), 1.0).otherwise(0.0)).alias("again"))
    return rows.where("since_last IS NOT NULL")


def fitted(training: DataFrame) -> PipelineModel:
    """A logistic regression, whose probabilities match the frequencies it was trained on."""
    model = LogisticRegression(labelCol="again", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), model]).fit(training)


def with_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """By the model's coefficients: a fitted model holds its session, which tasks cannot receive once it has observed metrics."""
    fit = model.stages[-1]
    margin = sum((c(name) * float(x) for name, x in zip(FEATURES, fit.coefficients)), F.lit(float(fit.intercept)))
    return customers.withColumn("probability", 1 / (1 + F.exp(-margin)))


def repeat_purchase(fact: DataFrame, folder: str, scored_at: str = "2025-04-01") -> DataFrame:
    """Probability of an order within 90 days from ``scored_at`` on, for every customer with an earlier one.

    Writes the model to ``folder/model`` for later scoring and a report to ``folder/report``: the mean
    squared error of a model trained one horizon earlier on the last known outcomes, and that of their
    base rate.  Where no earlier order is a horizon old, nothing can be learnt and every
    probability is a half.
    """
    day = dt.date.fromisoformat(scored_at)
    past = [day - dt.timedelta(days=HORIZON_DAYS * n) for n in range(1, PAST_DATES + 1)]
    orders = materialise(order_days(fact, day))
    known = materialise(customers_as_of(orders, past))
    now = customers_as_of(orders, [day])
    if known.isEmpty():
        return now.select("customer_key", F.lit(0.5).alias("probability"))

    last, earlier = known.where(c("as_of") == F.lit(past[0])), known.where(c("as_of") < F.lit(past[0]))
    if not earlier.isEmpty() and not last.isEmpty():
        error = lambda p: F.avg((p - c("again")) ** 2)
        rate = F.lit(last.agg(F.avg("again")).first()[0])
        report = with_probability(fitted(earlier), last).agg(F.count("*").alias("customers"), error(c("probability")).alias("model_error"), error(rate).alias("base_rate_error"))
        report.write.mode("overwrite").parquet(os.path.join(folder, "report"))
    model = fitted(known)
    model.write().overwrite().save(os.path.join(folder, "model"))
    return with_probability(model, now).select("customer_key", "probability")


def repeat_purchase_model(spark, exports: str) -> DataFrame:
    """Learn from the exports, with the model and its report below the shared folder."""
    return repeat_purchase(SalesModel(spark, exports).fact, new_run_dir(spark, "repeat-purchase"))
