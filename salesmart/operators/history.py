"""Type 2 history from successive full snapshots.

Intervals are ``[valid_from, valid_to)``; an open version has a NULL
``valid_to``.  A version starts at a snapshot where the key is present and was
absent from the previous snapshot or differs from it in a tracked column
(compared null-safely, column by column, never through a hash of
concatenated text); it ends at the next snapshot where the key is absent or
differs.  Untracked columns never open a version: a version carries their
value from the last snapshot inside it.

``history_from_snapshots`` builds the whole history in one set-based pass
(windows partitioned by key, so one key's rows are bounded by the number of
snapshots).  ``apply_snapshot`` adds one new snapshot to a stored history,
touching only open versions; both give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    if not left:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def snapshot_positions(snapshots: DataFrame, at: str) -> tuple[list, Column, Column]:
    """The sorted snapshot dates, and map expressions from a date to its position and successor.

    There is one date per snapshot, so the list is small and is collected once.
    """
    dates = sorted(r[0] for r in snapshots.select(at).distinct().collect())
    position = F.create_map(*[x for i, d in enumerate(dates) for x in (F.lit(d), F.lit(i + 1))]) if dates \
        else F.create_map()
    following = F.create_map(*[x for d, n in zip(dates, dates[1:]) for x in (F.lit(d), F.lit(n))]) \
        if len(dates) > 1 else None
    return dates, position, following


def _checked_snapshots(snapshots: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Exact copies count once; a key with two different rows in one snapshot fails.

    Rows are hash-partitioned by key once; the deduplication, the windows and
    the grouping that follow all cluster on the key plus other columns, so
    Spark reuses that partitioning instead of shuffling again.
    """
    distinct = snapshots.repartition(*keys).dropDuplicates()
    w = Window.partitionBy(*keys, at)
    unique = F.when(F.count(F.lit(1)).over(w) > 1,
                    F.raise_error(F.lit(f"key {list(keys)} repeated with different values in one snapshot"))
                    ).otherwise(F.lit(True))
    return distinct.withColumn("_unique", unique).where(F.col("_unique")).drop("_unique")


def newest(rows: DataFrame, at: str = "export_date") -> DataFrame:
    """The rows of the latest ``at``; only that one date is computed beforehand."""
    latest = rows.agg(F.max(at)).first()[0]
    return rows.where(F.col(at) == F.lit(latest))


def latest_snapshot(snapshot: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """A single snapshot, checked like those of a history: what the open rows of that history hold."""
    return _checked_snapshots(snapshot, list(keys), at).drop(at)


def history_from_snapshots(snapshots: DataFrame, keys: Sequence[str], at: str,
                           untracked: Sequence[str] = ()) -> DataFrame:
    """All versions implied by applying every snapshot in ``at`` order.

    ``at`` is a date column naming the snapshot; validity bounds are its
    midnight as a timestamp.
    """
    keys = list(keys)
    snaps = _checked_snapshots(snapshots, keys, at)
    tracked = [col for col in snaps.columns if col not in keys and col != at and col not in untracked]

    dates, position, following = snapshot_positions(snaps, at)
    if not dates:
        return snaps.select(*keys, *tracked, *untracked,
                            F.lit(None).cast("timestamp").alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))
    rows = snaps.withColumn("_idx", position[F.col(at)])
    nxt = following[F.col(at)] if following is not None else F.lit(None).cast(snaps.schema[at].dataType)
    rows = rows.withColumn("_next", nxt)

    by_key = Window.partitionBy(*keys).orderBy("_idx")
    prev_idx = F.lag("_idx").over(by_key)
    changed = _any_differs([F.col(t) for t in tracked], [F.lag(t).over(by_key) for t in tracked])
    starts = prev_idx.isNull() | (prev_idx != F.col("_idx") - 1) | changed
    rows = rows.withColumn("_start", starts.cast("int"))
    rows = rows.withColumn("_version", F.sum("_start").over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    aggs = [F.first(t, ignorenulls=False).alias(t) for t in tracked]
    aggs += [F.max_by(u, "_idx").alias(u) for u in untracked]
    aggs += [F.min(at).alias("_from"), F.max_by("_next", "_idx").alias("_to")]
    versions = rows.groupBy(*keys, "_version").agg(*aggs)
    return versions.select(
        *keys, *tracked, *untracked,
        F.col("_from").cast("timestamp").alias(VALID_FROM),
        F.col("_to").cast("timestamp").alias(VALID_TO),
    )


def last_applied(history: DataFrame):
    """Latest snapshot time already applied (greatest bound in the history)."""
    row = history.agg(F.greatest(F.max(VALID_FROM), F.max(VALID_TO)).alias("t")).collect()[0]
    return row["t"]


def apply_snapshot(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], at,
                   untracked: Sequence[str] = (), check_order: bool = True) -> DataFrame:
    """The history after applying one more full snapshot taken at ``at``.

    Closed versions pass through untouched; only open versions are compared.
    Re-applying the last snapshot changes nothing.  An ``at`` older than the
    last applied snapshot is rejected.
    """
    keys = list(keys)
    at_ts = F.lit(at).cast("timestamp")
    if check_order:
        last = last_applied(history)
        if last is not None:
            import datetime as _dt
            at_value = at if isinstance(at, _dt.datetime) else _dt.datetime.combine(at, _dt.time())
            if at_value.replace(tzinfo=None) < last.replace(tzinfo=None):
                raise ValueError(f"snapshot at {at} is older than the last applied one ({last})")
    value_cols = [c for c in history.columns if c not in keys and c not in (VALID_FROM, VALID_TO)]
    tracked = [c for c in value_cols if c not in untracked]
    snap = _checked_snapshots(snapshot.select(*keys, *value_cols).withColumn("_at", at_ts),
                              keys, "_at").drop("_at")

    closed = history.where(F.col(VALID_TO).isNotNull())
    open_rows = history.where(F.col(VALID_TO).isNull())
    o = open_rows.select(*keys, *[F.col(v).alias(f"_o_{v}") for v in value_cols],
                         F.col(VALID_FROM).alias("_o_from"), F.lit(True).alias("_in_old"))
    n = snap.select(*keys, *[F.col(v).alias(f"_n_{v}") for v in value_cols],
                    F.lit(True).alias("_in_new"))
    both = o.join(n, on=keys, how="full_outer")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    differs = _any_differs([F.col(f"_o_{t}") for t in tracked], [F.col(f"_n_{t}") for t in tracked])

    # Old open version: kept open (with untracked columns refreshed) or closed at ``at``.
    keep_open = in_old & in_new & ~differs
    old_version = both.where(in_old).select(
        *keys,
        *[(F.when(keep_open, F.col(f"_n_{v}")).otherwise(F.col(f"_o_{v}")) if v in untracked
           else F.col(f"_o_{v}")).alias(v) for v in value_cols],
        F.col("_o_from").alias(VALID_FROM),
        F.when(keep_open, F.lit(None).cast("timestamp")).otherwise(at_ts).alias(VALID_TO),
    )
    # New version: the key is new, or a tracked column changed.
    new_version = both.where(in_new & (~in_old | differs)).select(
        *keys, *[F.col(f"_n_{v}").alias(v) for v in value_cols],
        at_ts.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO),
    )
    return closed.unionByName(old_version).unionByName(new_version)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.where(F.col(VALID_TO).isNull())


def rows_as_of(history: DataFrame, at) -> DataFrame:
    """Versions valid at time ``at``: ``valid_from <= at < valid_to`` (or open)."""
    t = F.lit(at).cast("timestamp")
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))
