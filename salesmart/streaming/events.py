"""Interaction events: deduplication, lateness and sliding-window features.

The same expressions serve a static DataFrame (a backfill, or a test) and a
streaming one; ``streaming.pipeline`` wires them into checkpointed streams.

Counting rules: the interaction type is trimmed and lower-cased and only
``view``, ``add_to_cart`` and ``purchase`` count; events without a customer
are dropped; a re-delivered event counts once, judged by its first arrival;
an event whose first arrival is more than ``lateness`` after its event time
is late and excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

COUNTED_TYPES = ("view", "add_to_cart", "purchase")
EVENT_COLUMNS = ("event_id", "customer_id", "product_id", "interaction_type", "event_timestamp", "arrived_at")
LATENESS = "10 minutes"
WINDOW = "5 minutes"
SLIDE = "1 minute"


def normalised_type(col: Column | None = None) -> Column:
    return F.lower(F.trim(col if col is not None else c("interaction_type")))


def is_late(lateness: str = LATENESS) -> Column:
    return c("arrived_at") > c("event_timestamp") + F.expr(f"INTERVAL {lateness}")


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the earliest ``arrived_at`` (static input)."""
    earliest = events.groupBy("event_id").agg(F.min_by(F.struct(*EVENT_COLUMNS), c("arrived_at")).alias("e"))
    return earliest.select("e.*")


def counted(deduped: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Deduplicated events that count for features, with the normalised type."""
    typed = deduped.withColumn("interaction_type", normalised_type())
    return typed.where(c("interaction_type").isin(*COUNTED_TYPES) & c("customer_id").isNotNull()
                       & ~is_late(lateness))


def late_events(deduped: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Events too late for the feature windows, with the delay in whole seconds."""
    delay = F.floor((c("arrived_at").cast("double") - c("event_timestamp").cast("double"))).cast("bigint")
    return deduped.where(is_late(lateness)).select(
        "event_id", "customer_id", "product_id", "event_timestamp", "arrived_at", delay.alias("delay_seconds"))


def feature_windows(events: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Per customer and sliding window: distinct products touched and counts by type.

    Works on a static or a streaming DataFrame of counted events; on a stream
    it must follow a watermark on ``event_timestamp``.
    """
    t = c("interaction_type")
    agg = events.groupBy("customer_id", F.window("event_timestamp", size, slide).alias("w")).agg(
        F.sort_array(F.collect_set("product_id")).alias("recent_product_ids"),
        F.count_if(t == "view").alias("view_count"),
        F.count_if(t == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(t == "purchase").alias("purchase_count"))
    return agg.select("customer_id", c("w.start").alias("window_start"), c("w.end").alias("window_end"),
                      "recent_product_ids", "view_count", "add_to_cart_count", "purchase_count")


def added_features(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """The windows of ``new`` with what ``earlier`` has for the same ones; the two must come from different events."""
    old = earlier.select("customer_id", "window_start", F.struct("*").alias("old"))
    counts = [f"{name}_count" for name in COUNTED_TYPES]
    products = F.array_union("recent_product_ids", F.coalesce("old.recent_product_ids", F.array().cast("array<bigint>")))
    return new.join(old, ["customer_id", "window_start"], "left").select(
        "customer_id", "window_start", "window_end", F.sort_array(products).alias("recent_product_ids"),
        *((c(n) + F.coalesce(f"old.{n}", F.lit(0))).alias(n) for n in counts))


def interaction_features(events: DataFrame) -> DataFrame:
    """Batch form of the streaming feature job."""
    return feature_windows(counted(first_arrivals(events)))


def latest_features(features: DataFrame) -> DataFrame:
    """Each customer's window with the greatest start; ``feature_time`` is its end."""
    latest = features.groupBy("customer_id").agg(
        F.max_by(F.struct(*[x for x in features.columns if x != "customer_id"]), c("window_start")).alias("f"))
    return latest.select("customer_id", "f.*").withColumn("feature_time", c("window_end"))


def interaction_conversion(events: DataFrame) -> DataFrame:
    """Per product: viewers, carters and buyers (distinct customers) and conversion rates.

    Events are reduced to distinct ``(product, customer, type)`` first, so the
    three distinct counts become plain conditional counts.
    """
    touched = counted(first_arrivals(events)).select("product_id", "customer_id", "interaction_type").distinct()
    t = c("interaction_type")
    per = touched.groupBy("product_id").agg(
        F.count_if(t == "view").alias("viewers"), F.count_if(t == "add_to_cart").alias("carters"),
        F.count_if(t == "purchase").alias("buyers"))

    def rate(n: str) -> Column:
        return F.when(c("viewers") == 0, F.lit(None).cast("double")).otherwise(c(n).cast("double") / c("viewers"))

    return per.select("product_id", "viewers", "carters", "buyers", rate("carters").alias("view_to_cart"),
                      rate("buyers").alias("view_to_purchase"))


def approx_product_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and exact counted events per product."""
    return counted(first_arrivals(events)).groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("events"))


def point_in_time_features(events: DataFrame) -> DataFrame:
    """Each counted purchase with the customer's features as they stood before it.

    A feature row is dated at its window end; the match is the same customer's
    row with the greatest ``window_end <= event_timestamp``.  Windows start on
    whole minutes, so that row is fully determined by the customer's latest
    counted event strictly before the purchase's minute: its end is the earlier
    of that event's minute + 5 and the purchase's minute.  The as-of step is
    therefore a lookup over events, followed by an equi-join on the window.
    """
    from ..operators.asof import latest_before

    events_counted = counted(first_arrivals(events))
    features = feature_windows(events_counted)
    purchases = events_counted.where(c("interaction_type") == "purchase").select(
        "event_id", "customer_id", "product_id", "event_timestamp",
        F.date_trunc("minute", "event_timestamp").alias("_minute"))
    found = latest_before(purchases, events_counted, "customer_id", "_minute", "event_timestamp", "_last")
    end = F.least(F.date_trunc("minute", c("_last")) + F.expr("INTERVAL 5 MINUTES"), c("_minute"))
    probes = found.withColumn("_start", end - F.expr("INTERVAL 5 MINUTES"))
    f = features.select(c("customer_id").alias("_fc"), c("window_start").alias("_fs"), "window_end",
                        "recent_product_ids", "view_count", "add_to_cart_count", "purchase_count")
    joined = probes.join(f, (c("customer_id") == c("_fc")) & (c("_start") == c("_fs")), "left")
    return joined.select("event_id", "customer_id", "product_id", "event_timestamp",
                         c("window_end").alias("feature_window_end"), "recent_product_ids", "view_count",
                         "add_to_cart_count", "purchase_count")
