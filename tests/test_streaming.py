"""Streaming jobs resume from their checkpoints without loss or duplicates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart.plans import clean
from salesmart.streaming import events as ev
from salesmart.streaming import pipeline

T0 = dt.datetime(2025, 6, 1, 10, 0, 0)


def _events(spark):
    """Made-up events: copies redelivered later, a late event, odd types and a missing customer."""
    m = dt.timedelta(minutes=1)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, 7, 100, "view", T0, T0 + s),
        (2, 7, 101, " View", T0 + 2 * m, T0 + 2 * m + s),
        (2, 7, 101, " View", T0 + 2 * m, T0 + 40 * m),          # redelivered copy
        (3, 7, 102, "purchase", T0 + 3 * m, T0 + 30 * m),       # late: arrives 27 minutes after
        (4, 8, 100, "PURCHASE", T0 + 61 * m, T0 + 61 * m + s),
        (5, None, 100, "view", T0 + 62 * m, T0 + 62 * m + s),   # no customer
        (6, 8, 103, "wishlist", T0 + 63 * m, T0 + 63 * m + s),
        (7, 8, 104, "add_to_cart", T0 + 90 * m, T0 + 90 * m + s),
        (4, 8, 100, "PURCHASE", T0 + 61 * m, T0 + 95 * m),      # redelivered in a later file
    ]
    return spark.createDataFrame(rows, pipeline.EVENT_SCHEMA)


def _land(df, folder, name):
    """Each arriving export is a folder ``file=<name>`` that the stream picks up."""
    df.coalesce(1).write.parquet(os.path.join(folder, f"file={name}"))


def test_event_streams_resume_and_match_batch(spark, tmp_path):
    events = _events(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    d = {k: os.path.join(out, k) for k in ("dedup", "late", "features", "latest", "c1", "c2")}
    arrival = F.col("arrived_at")
    _land(events.where(arrival < T0 + dt.timedelta(minutes=35)), landing, "part-1")
    pipeline.start_event_dedup(spark, landing, d["dedup"], d["late"], d["c1"]).awaitTermination()
    pipeline.start_feature_stream(spark, d["dedup"], d["features"], d["latest"], d["c2"]).awaitTermination()
    # Stop here, then more files arrive and both streams resume from their checkpoints.
    _land(events.where(arrival >= T0 + dt.timedelta(minutes=35)), landing, "part-2")
    pipeline.start_event_dedup(spark, landing, d["dedup"], d["late"], d["c1"]).awaitTermination()
    pipeline.start_feature_stream(spark, d["dedup"], d["features"], d["latest"], d["c2"]).awaitTermination()

    deduped = pipeline.current_dedup(spark, d["dedup"])
    want = ev.first_arrivals(events)
    assert deduped.exceptAll(want).count() == 0 and want.exceptAll(deduped).count() == 0
    feats = pipeline.current_features(spark, d["features"])
    want_f = ev.interaction_features(events)
    assert feats.exceptAll(want_f).count() == 0 and want_f.exceptAll(feats).count() == 0
    latest = pipeline.current_latest_features(spark, d["latest"])
    want_l = ev.latest_features(want_f)
    assert latest.exceptAll(want_l).count() == 0 and want_l.exceptAll(latest).count() == 0
    late = {r["event_id"] for r in pipeline.read_log(spark, d["late"]).collect()}
    assert late == {3}
    # Each counted event lies in five windows; customer 7's two events overlap in three.
    assert want_f.where("customer_id = 7").count() == 7


def test_written_but_uncommitted_batch_counts_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    d = {k: str(tmp_path / k) for k in ("dedup", "late", "features", "latest", "c1", "c2")}
    os.makedirs(landing)
    _land(_events(spark), landing, "part-1")
    for _ in range(2):
        pipeline.start_event_dedup(spark, landing, d["dedup"], d["late"], d["c1"]).awaitTermination()
        pipeline.start_feature_stream(spark, d["dedup"], d["features"], d["latest"], d["c2"]).awaitTermination()
        # The stream stopped after writing the batch and before committing it.
        commits = os.path.join(d["c1"], "commits")
        for name in os.listdir(commits):
            os.remove(os.path.join(commits, name))
    feats = pipeline.current_features(spark, d["features"])
    want = ev.interaction_features(_events(spark))
    assert feats.exceptAll(want).count() == 0 and want.exceptAll(feats).count() == 0


def test_features_count_old_events_and_keep_no_state(spark, tmp_path):
    """Made-up exports that land in the wrong order: windows across midnight get their events from three batches."""
    landing = str(tmp_path / "landing")
    d = {k: str(tmp_path / k) for k in ("dedup", "late", "features", "latest", "c1", "c2")}
    os.makedirs(landing)
    midnight, second = dt.datetime(2025, 6, 2), dt.timedelta(seconds=1)
    rows = [[(1, 7, 102, "view", 70), (2, 7, 100, "purchase", 90), (3, 8, 100, "view", 7200)],
            [(4, 7, 101, "view", -50), (5, 7, 100, "view", -20)],
            [(6, 7, 103, "add_to_cart", 10), (7, 9, 100, "view", -90_000)]]
    exports = [[(*event, midnight + at * second, midnight + (at + 1) * second) for *event, at in part] for part in rows]
    for i, part in enumerate(exports):
        _land(spark.createDataFrame(part, pipeline.EVENT_SCHEMA), landing, f"part-{i}")
        pipeline.start_event_dedup(spark, landing, d["dedup"], d["late"], d["c1"]).awaitTermination()
        pipeline.start_feature_stream(spark, d["dedup"], d["features"], d["latest"], d["c2"]).awaitTermination()
        want = ev.interaction_features(spark.createDataFrame(sum(exports[:i + 1], []), pipeline.EVENT_SCHEMA))
        feats, latest = pipeline.current_features(spark, d["features"]), pipeline.current_latest_features(spark, d["latest"])
        assert sorted(feats.collect()) == sorted(want.collect())
        assert sorted(latest.collect()) == sorted(ev.latest_features(want).collect())
    assert not os.path.exists(os.path.join(d["c2"], "state"))


def test_order_line_ingest_resumes(spark, tmp_path):
    cols = pipeline.LINE_SOURCE_SCHEMA
    rows = [(1, 1, None, "2", 10, 1, "10.00", "0.00", "20.00", None, "exports/2024-01-01/SalesOrderDetail.csv"),
            (1, 2, None, "", 11, 1, "5.00", "0.00", "5.00", None, "exports/2024-01-01/SalesOrderDetail.csv"),
            (2, 3, None, " 3 ", 10, 2, "10.00", "0.10", "27.00", None, "exports/2024-01-02/SalesOrderDetail.csv"),
            (2, 3, None, " 3 ", 10, 2, "10.00", "0.10", "27.00", None, "exports/2024-01-02/SalesOrderDetail.csv")]
    df = spark.createDataFrame(rows, cols)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(df.where(F.col("export_file").contains("01-01")), landing, "f1")
    pipeline.start_order_line_ingest(spark, landing, out + "/lines", out + "/q", out + "/ckpt").awaitTermination()
    _land(df.where(F.col("export_file").contains("01-02")), landing, "f2")
    pipeline.start_order_line_ingest(spark, landing, out + "/lines", out + "/q", out + "/ckpt").awaitTermination()
    got = pipeline.ingested_lines(spark, out + "/lines")
    want = clean.clean_order_lines(df, extra=("export_file",))
    assert got.count() == 3 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert pipeline.read_log(spark, out + "/q").count() == 1


def test_sliding_windows_golden(spark):
    at = dt.datetime(2025, 6, 1, 10, 0, 30)
    buy = dt.datetime(2025, 6, 1, 10, 2, 10)
    events = spark.createDataFrame([(1, 5, 1, "view", at, at), (2, 5, 2, "purchase", buy, buy)],
                                   pipeline.EVENT_SCHEMA)
    rows = {r["window_start"].strftime("%H:%M"): (list(r["recent_product_ids"]), r["view_count"], r["purchase_count"])
            for r in ev.interaction_features(events).collect()}
    assert rows == {"09:56": ([1], 1, 0), "09:57": ([1], 1, 0), "09:58": ([1, 2], 1, 1), "09:59": ([1, 2], 1, 1),
                    "10:00": ([1, 2], 1, 1), "10:01": ([2], 0, 1), "10:02": ([2], 0, 1)}
