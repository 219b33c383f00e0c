"""A versioned feature store for interaction and RFM features.

Each publication writes a feature set to ``<root>/<feature_set>/version=<v>``
with the time its values refer to, and a catalog row per feature records its
description, owner, freshness target and how fresh the stored values are.
A rerun replaces its own version and leaves the others; readers take the newest version of each set.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

c = F.col


@dataclass(frozen=True)
class FeatureSet:
    name: str
    keys: tuple[str, ...]
    time_col: str
    owner: str
    freshness_minutes: int
    descriptions: dict[str, str] = field(default_factory=dict)


INTERACTION_FEATURES = FeatureSet(
    name="customer_interaction_windows",
    keys=("customer_id", "window_start"),
    time_col="window_end",
    owner="personalisation",
    freshness_minutes=5,
    descriptions={
        "recent_product_ids": "Distinct products the customer touched in the 5-minute window, ascending",
        "view_count": "Product views in the window",
        "add_to_cart_count": "Add-to-cart events in the window",
        "purchase_count": "Purchase events in the window",
    },
)

RFM_FEATURES = FeatureSet(
    name="customer_rfm",
    keys=("customer_key",),
    time_col="as_of",
    owner="customer-analytics",
    freshness_minutes=24 * 60,
    descriptions={
        "recency_days": "Days from the last order to the as-of date",
        "frequency": "Distinct orders before the as-of date",
        "monetary": "Net revenue of those orders",
        "r_score": "Recency score 1-5 (5 is most recent)",
        "f_score": "Frequency score 1-5",
        "m_score": "Monetary score 1-5",
        "segment": "Champion, Loyal, At-Risk or Lost",
    },
)


def publish(df: DataFrame, fs: FeatureSet, root: str, version: str) -> str:
    """Write one version of a feature set; an existing version folder is replaced whole."""
    path = os.path.join(root, fs.name, f"version={version}")
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, fs: FeatureSet, root: str) -> DataFrame:
    """The newest published version of a feature set by the number its name ends in, so ``v10`` follows ``v9``."""
    all_versions = spark.read.parquet(os.path.join(root, fs.name)).withColumn("version", c("version").cast("string"))
    number = F.regexp_extract("version", r"([0-9]+)$", 1).try_cast("long")
    newest = all_versions.agg(F.max(F.struct(number, "version"))["version"].alias("version"))
    return all_versions.join(newest, "version", "inner")


def catalog(published: list[tuple[FeatureSet, DataFrame, str]], reference_time) -> DataFrame:
    """One row per feature: description, owner, freshness target and measured freshness."""
    frames = []
    ref = F.lit(reference_time).cast("timestamp")
    for fs, df, version in published:
        stats = df.agg(F.count(F.lit(1)).alias("row_count"), F.max(c(fs.time_col).cast("timestamp")).alias("t"))
        features = F.array(*[F.struct(F.lit(n).alias("feature_name"), F.lit(d).alias("description"),
                                      F.lit(df.schema[n].dataType.simpleString()).alias("data_type"))
                             for n, d in fs.descriptions.items()])
        frames.append(stats.select(
            F.lit(fs.name).alias("feature_set"), F.inline(features), F.lit(fs.owner).alias("owner"),
            F.lit(fs.freshness_minutes).alias("freshness_target_minutes"), F.lit(version).alias("version"),
            "row_count", c("t").alias("latest_feature_time"),
            ((ref.cast("long") - c("t").cast("long")) / 60).cast("double").alias("staleness_minutes")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("within_target", c("staleness_minutes") <= c("freshness_target_minutes"))


def feature_versions(spark: SparkSession, interaction: DataFrame, rfm: DataFrame, root: str, version: str,
                     reference_time, rfm_as_of) -> DataFrame:
    """Publish both feature sets as ``version`` and return the feature catalog."""
    rfm = rfm.withColumn("as_of", F.lit(rfm_as_of).cast("timestamp"))
    publish(interaction, INTERACTION_FEATURES, root, version)
    publish(rfm, RFM_FEATURES, root, version)
    stored = [(INTERACTION_FEATURES, read_latest(spark, INTERACTION_FEATURES, root), version),
              (RFM_FEATURES, read_latest(spark, RFM_FEATURES, root), version)]
    return catalog(stored, reference_time)
