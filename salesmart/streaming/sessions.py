"""Shop visits from the stream of interaction events.

A visit is a longest run of a customer's counted events with no pause above the gap.  Each
micro-batch reduces its events to parts: what a customer did in one stretch of the clock as long as
the gap.  Events of a stretch always belong together, so parts never need to be split, and a
customer has few of them however busy.  Parts of any batches make up the visits, so
an event that arrives late extends a visit, or joins two, as if it had been there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import use_utc
from . import events as ev
from .pipeline import BATCH, EVENT_DATE, EVENT_SCHEMA, read_log, write_batch

c = F.col
GAP_MINUTES = 30
COUNTS = ("view_count", "add_to_cart_count", "purchase_count")
PART_SCHEMA = ("customer_id bigint, session_start timestamp, session_end timestamp, view_count bigint, add_to_cart_count bigint, "
               "purchase_count bigint, products array<bigint>, carted array<bigint>, bought array<bigint>")


def session_parts(counted: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Counted events per customer and stretch of ``gap_minutes``: first and last time, counts and products."""
    kind = c("interaction_type")
    products = lambda name: F.collect_set(F.when(kind == name, c("product_id")))
    stretch = F.floor(F.unix_micros("event_timestamp") / (gap_minutes * 60_000_000))
    return counted.groupBy("customer_id", stretch.alias("stretch")).agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        *(F.count_if(kind == name).alias(f"{name}_count") for name in ev.COUNTED_TYPES),
        F.collect_set("product_id").alias("products"), products("add_to_cart").alias("carted"), products("purchase").alias("bought"),
    ).drop("stretch")


def merged_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: start, end, events by type, distinct products and those left in the cart."""
    in_order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    until = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = until.isNull() | (c("session_start") > until + F.make_interval(mins=F.lit(gap_minutes)))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn(
        "visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    every = lambda name: F.array_distinct(F.flatten(F.collect_list(name)))
    visits = numbered.groupBy("customer_id", "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *(F.sum(n).alias(n) for n in COUNTS), *(every(n).alias(n) for n in ("products", "carted", "bought")))
    return visits.select(
        "customer_id", "session_start", "session_end", *COUNTS, F.size("products").cast("bigint").alias("product_count"),
        F.sort_array(F.array_except("carted", "bought")).alias("abandoned_product_ids"))


def shopping_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Batch form of the stream, for a table of raw events."""
    return merged_sessions(session_parts(ev.counted(ev.first_arrivals(events)), gap_minutes), gap_minutes)


def start_session_stream(spark: SparkSession, dedup_dir: str, parts_dir: str, checkpoint: str,
                         gap_minutes: int = GAP_MINUTES, available_now: bool = True) -> StreamingQuery:
    """Write the parts of visits from the deduplicated events, a folder per micro-batch, which a retry replaces."""
    use_utc(spark)
    stream = spark.readStream.schema(EVENT_SCHEMA + f", {BATCH} bigint, {EVENT_DATE} date").parquet(dedup_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(session_parts(ev.counted(batch.drop(BATCH, EVENT_DATE)), gap_minutes), parts_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_sessions(spark: SparkSession, parts_dir: str, sessions_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Write the table of visits as they stand, those still open included, and read it back."""
    merged_sessions(read_log(spark, parts_dir, PART_SCHEMA), gap_minutes).write.mode("overwrite").parquet(sessions_dir)
    return spark.read.parquet(sessions_dir)
