"""Product picks that follow each customer's live interaction features.

The stream reads the log of latest features and renews the picks of the customers in each
micro-batch.  A customer's picks are one row with a list, so that a new list replaces the old
one whole, also when it is shorter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.materialise import materialise
from ..operators.ranking import top_k_per_group
from ..plans.recommend import best_together, partners
from ..session import use_utc
from .pipeline import BATCH, current_latest_features, read_log, write_batch

c = F.col
PICKS = 10
PICK = "array<struct<product_id:bigint,source:string,score:bigint>>"
PICKS_SCHEMA = f"customer_id bigint, feature_time timestamp, picks {PICK}, {BATCH} bigint"
FEATURE_SCHEMA = f"customer_id bigint, window_start timestamp, {BATCH} bigint"


def picks_for(features: DataFrame, together: DataFrame, trending: DataFrame, k: int = PICKS) -> DataFrame:
    """One row per customer with its picks in order.

    Products are scored by the orders that hold them together with each recent product.  Many
    customers touched the same products, so every set of recent products is scored once.
    Where nothing was bought together with them, the ``k`` leading products of 30 days are taken.
    """
    features = materialise(features)
    sets = materialise(features.groupBy(c("recent_product_ids").alias("products")).agg(F.min("customer_id").alias("set_id")))
    best = best_together(sets, together, k).join(sets.select("set_id", c("products").alias("recents")), "set_id")
    pick = F.struct("position", "product_id", F.lit("personal").alias("source"), "score")
    best = best.groupBy("recents").agg(F.sort_array(F.collect_list(pick)).alias("best"))
    best = best.withColumn("best", F.transform("best", lambda p: F.struct(p["product_id"], p["source"], p["score"])).cast(PICK))

    leading = trending.where(c("window_days") == 30).orderBy("rank", "product_id").limit(k).collect()
    popular = F.array(*(F.struct(F.lit(r["product_id"]), F.lit("trending"), F.lit(r["total_interactions"])) for r in leading)).cast(PICK)
    return features.join(best, c("recent_product_ids") == c("recents"), "left").select(
        "customer_id", "feature_time", F.coalesce("best", popular).alias("picks"))


def start_pick_stream(spark: SparkSession, latest_dir: str, together: DataFrame, trending: DataFrame, picks_dir: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Renew the picks of every customer whose latest features change.

    ``latest_dir`` is the log that ``start_feature_stream`` writes.  ``together`` (from
    ``partners``) and ``trending`` are tables as they stood when the stream was started.
    """
    use_utc(spark)
    stream = spark.readStream.schema(FEATURE_SCHEMA).parquet(latest_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        features = current_latest_features(spark, latest_dir).join(batch.select("customer_id").distinct(), "customer_id", "left_semi")
        write_batch(picks_for(features, together, trending), picks_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_picks(spark: SparkSession, picks_dir: str) -> DataFrame:
    """One row per customer and position, from each customer's last list."""
    last = top_k_per_group(read_log(spark, picks_dir, PICKS_SCHEMA), ["customer_id"], [c(BATCH).desc()], 1).drop("position")
    return last.select("customer_id", "feature_time", F.posexplode("picks").alias("position", "pick")).select(
        "customer_id", (c("position") + 1).alias("position"), "pick.*", "feature_time")
