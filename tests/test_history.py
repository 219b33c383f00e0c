import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators.history import apply_snapshot, current_rows, history_from_snapshots

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
T = {D1: dt.datetime(2025, 1, 1), D2: dt.datetime(2025, 2, 1), D3: dt.datetime(2025, 3, 1)}
SNAPSHOTS = [
    (D1, "A", 10, "m1"), (D1, "B", None, "m1"), (D1, "C", 30, "m1"),
    (D2, "A", 10, "m2"), (D2, "B", 20, "m2"), (D2, "D", 40, "m2"),
    (D3, "A", 11, "m3"), (D3, "B", 20, "m2"), (D3, "C", 30, "m1"),
]
EXPECTED = {
    ("A", 10, "m2", T[D1], T[D3]), ("A", 11, "m3", T[D3], None),
    ("B", None, "m1", T[D1], T[D2]), ("B", 20, "m2", T[D2], None),
    ("C", 30, "m1", T[D1], T[D2]), ("C", 30, "m1", T[D3], None),
    ("D", 40, "m2", T[D2], T[D3]),
}
SCHEMA = "at date, k string, price int, modified string"


def _rows(df):
    return {tuple(r) for r in df.select("k", "price", "modified", "valid_from", "valid_to").collect()}


def test_history_from_snapshots(spark):
    snaps = spark.createDataFrame(SNAPSHOTS + [SNAPSHOTS[0]], SCHEMA)  # an exact copy counts once
    hist = history_from_snapshots(snaps, ["k"], "at", untracked=["modified"])
    assert _rows(hist) == EXPECTED


def test_incremental_equals_batch_and_replay_is_noop(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    first = history_from_snapshots(snaps.where(F.col("at") == D1), ["k"], "at", untracked=["modified"])
    hist = first
    for d in (D2, D3):
        snap = snaps.where(F.col("at") == d).drop("at")
        hist = apply_snapshot(hist, snap, ["k"], T[d], untracked=["modified"])
    assert _rows(hist) == EXPECTED
    again = apply_snapshot(hist, snaps.where(F.col("at") == D3).drop("at"), ["k"], T[D3], untracked=["modified"])
    assert _rows(again) == EXPECTED
    with pytest.raises(ValueError):
        apply_snapshot(hist, snaps.where(F.col("at") == D1).drop("at"), ["k"], T[D1], untracked=["modified"])


def test_open_rows_equal_last_snapshot_and_no_overlap(spark):
    hist = history_from_snapshots(spark.createDataFrame(SNAPSHOTS, SCHEMA), ["k"], "at", untracked=["modified"])
    open_rows = {(r["k"], r["price"], r["modified"]) for r in current_rows(hist).collect()}
    assert open_rows == {(k, p, m) for d, k, p, m in SNAPSHOTS if d == D3}
    by_key = {}
    for r in hist.collect():
        by_key.setdefault(r["k"], []).append((r["valid_from"], r["valid_to"] or dt.datetime.max))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to <= b_from


def test_conflicting_key_in_one_snapshot_fails(spark):
    bad = spark.createDataFrame([(D1, "A", 1, "m"), (D1, "A", 2, "m")], SCHEMA)
    with pytest.raises(Exception):
        history_from_snapshots(bad, ["k"], "at").collect()


def test_snapshot_change_log(spark):
    from salesmart.plans.analytics import snapshot_change_log

    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA).withColumnRenamed("k", "product_id").withColumnRenamed(
        "at", "export_date").withColumnRenamed("modified", "modified_date")
    got = {tuple(r) for r in snapshot_change_log(snaps).collect()}
    assert got == {("A", D2, "touched"), ("B", D2, "updated"), ("C", D2, "deleted"), ("D", D2, "inserted"),
                   ("A", D3, "updated"), ("C", D3, "inserted"), ("D", D3, "deleted")}
