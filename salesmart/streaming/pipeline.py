"""Checkpointed Structured Streaming jobs for interaction events and order lines.

Every sink is written by ``foreachBatch`` into a folder per micro-batch
(``<table>/batch_id=N``), overwritten if the batch is retried, so a restart
from the checkpoint never duplicates rows.  A finished batch of deduplicated
events is left untouched instead, because the feature stream may have read its
files already and would count files with new names again.  Readers reduce the log to the
current rows.

* ``start_event_dedup``: keeps the first arrival of every event id.  Within a
  micro-batch the earliest copy wins; copies from earlier batches are found in
  the deduplicated table itself, which is partitioned by event date so the
  lookup reads only the dates present in the batch.  State therefore never
  depends on a redelivery horizon.  Late events also go to a quarantine table.
* ``start_feature_stream``: sliding 5-minute windows, re-emitted whenever an
  event changes them.  A micro-batch counts its own events and adds what earlier
  batches had written for the same windows.  The feature log is thus the only
  state: nothing is held in memory between batches, a batch may be as large as
  the whole history, and no event is dropped for its age.  The log is partitioned by
  window date, so that only the dates present in the batch are looked up.
* ``start_order_line_ingest``: one export file per trigger, typed and validated
  like the cleaned lines table, with rejected rows quarantined per file.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ranking import top_k_per_group
from ..operators.quality import all_hold, rejected_rows
from ..plans.clean import line_rules, type_order_lines
from ..session import has_table, use_utc
from . import events as ev

c = F.col
BATCH = "batch_id"


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table_dir, f"{BATCH}={batch_id}"))


def _is_finished(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether the write of a batch folder was committed, as its success marker tells."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, f"{BATCH}={batch_id}", "_SUCCESS"))
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a batch log already holds at least one batch folder."""
    return has_table(spark, path) and BATCH in spark.read.parquet(path).columns


def read_log(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


EVENT_SCHEMA = ("event_id bigint, customer_id bigint, product_id bigint, interaction_type string, "
                "event_timestamp timestamp, arrived_at timestamp")
EVENT_COLUMNS = ev.EVENT_COLUMNS
EVENT_DATE = "event_date"


def start_event_dedup(spark: SparkSession, source_dir: str, dedup_dir: str, late_dir: str, checkpoint: str,
                      files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream events from ``source_dir`` into a deduplicated table and a late-event table."""
    use_utc(spark)
    stream = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir).select(*EVENT_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        if _is_finished(spark, dedup_dir, batch_id):
            return
        first = ev.first_arrivals(batch).withColumn(EVENT_DATE, F.to_date("event_timestamp")).persist()
        # A re-delivered copy has its first copy's event time, so earlier copies
        # can only sit in the event-date partitions present in this batch.
        days = [r[0] for r in first.select(EVENT_DATE).distinct().collect()]
        if not days:
            first.unpersist()
            return
        fresh = first
        if _has_data(spark, dedup_dir):
            seen = (read_log(spark, dedup_dir).where((c(BATCH) < batch_id) & c(EVENT_DATE).isin(days))
                    .select("event_id"))
            fresh = first.join(seen, "event_id", "left_anti")
        fresh = fresh.persist()
        # The deduplicated events come last: once they are there, the batch is complete.
        write_batch(ev.late_events(fresh), late_dir, batch_id)
        write_batch(fresh, dedup_dir, batch_id, partition_by=(EVENT_DATE,))
        fresh.unpersist()
        first.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


WINDOW_DATE = "window_date"
WINDOW_SCHEMA = ("customer_id bigint, window_start timestamp, window_end timestamp, recent_product_ids array<bigint>, "
                 f"view_count bigint, add_to_cart_count bigint, purchase_count bigint, {BATCH} bigint, {WINDOW_DATE} date")


def start_feature_stream(spark: SparkSession, dedup_dir: str, features_dir: str, latest_dir: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sliding-window features from the deduplicated events.

    Each micro-batch's updated windows are appended to the feature log; the
    per-customer latest window is upserted into ``latest_dir`` the same way.
    """
    use_utc(spark)
    stream = spark.readStream.schema(EVENT_SCHEMA + f", {BATCH} bigint, {EVENT_DATE} date").parquet(dedup_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        windows = ev.feature_windows(ev.counted(batch.drop(BATCH, EVENT_DATE)))
        if batch_id > 0:
            # The windows of an event shortly after midnight begin on the day before.
            days = [r[0] for r in batch.where(c(EVENT_DATE).isNotNull()).select(EVENT_DATE).distinct().collect()]
            dates = sorted({*days, *(day - timedelta(days=1) for day in days)})
            log = read_log(spark, features_dir, WINDOW_SCHEMA).where((c(BATCH) < batch_id) & c(WINDOW_DATE).isin(dates))
            windows = ev.added_features(windows, _last_versions(log))
        write_batch(windows.withColumn(WINDOW_DATE, F.to_date("window_start")), features_dir, batch_id, partition_by=(WINDOW_DATE,))
        written = read_log(spark, features_dir, WINDOW_SCHEMA).where(c(BATCH) == batch_id).drop(BATCH, WINDOW_DATE)
        write_batch(ev.latest_features(written), latest_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _last_versions(log: DataFrame) -> DataFrame:
    return top_k_per_group(log, ["customer_id", "window_start"], [c(BATCH).desc()], 1).drop(BATCH, WINDOW_DATE, "position")


def current_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """The feature table: the last emitted version of every (customer, window)."""
    return _last_versions(read_log(spark, features_dir, WINDOW_SCHEMA))


def current_latest_features(spark: SparkSession, latest_dir: str) -> DataFrame:
    """One row per customer: the greatest window start, last emitted version."""
    log = read_log(spark, latest_dir)
    return top_k_per_group(log, ["customer_id"], [c("window_start").desc(), c(BATCH).desc()], 1).drop(BATCH, "position")


def current_dedup(spark: SparkSession, dedup_dir: str) -> DataFrame:
    return read_log(spark, dedup_dir).drop(BATCH, EVENT_DATE)


LINE_SOURCE_SCHEMA = ("sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, "
                      "order_qty string, product_id bigint, special_offer_id bigint, unit_price string, "
                      "unit_price_discount string, line_total string, modified_date string, export_file string")


def start_order_line_ingest(spark: SparkSession, landing_dir: str, lines_dir: str, quarantine_dir: str,
                            checkpoint: str, available_now: bool = True,
                            files_per_trigger: int = 256) -> StreamingQuery:
    """Ingest new order-line export files, oldest first, into the cleaned lines table."""
    use_utc(spark)
    stream = (spark.readStream.schema(LINE_SOURCE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir).select(*[f.split()[0] for f in LINE_SOURCE_SCHEMA.split(", ")]))

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = type_order_lines(batch, extra=("export_file",)).persist()
        rules = line_rules()
        write_batch(typed.where(all_hold(rules)), lines_dir, batch_id)
        write_batch(rejected_rows(typed, rules), quarantine_dir, batch_id)
        typed.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    return read_log(spark, lines_dir).drop(BATCH)
