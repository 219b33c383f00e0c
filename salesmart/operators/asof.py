"""As-of lookup: for each probe, the latest candidate time strictly before it.

Spark has no as-of join.  A plain ``last(..., ignorenulls)`` window partitioned
by key would put one hot key's rows in one task, so the lookup runs in two
levels: first inside ``(key, time bucket)`` partitions (an hour by default),
then, for probes that found nothing in their own bucket, over one summary row
per ``(key, bucket)``, whose count per key is bounded by the calendar rather
than by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def latest_before(probes: DataFrame, candidates: DataFrame, key: str, probe_time: str,
                  cand_time: str, out: str = "match_time", bucket: str = "hour") -> DataFrame:
    """``probes`` plus ``out``: the greatest candidate time ``< probe_time`` for the same key.

    ``probes`` must be distinct on ``(key, probe_time)`` or carry their own id;
    every probe row is kept (``out`` is NULL when nothing precedes it).
    """
    p = probes.withColumn("_t", c(probe_time)).withColumn("_kind", F.lit(0))
    cand = candidates.select(c(key), c(cand_time).alias("_t")).distinct().withColumn("_kind", F.lit(1))
    cols = [x for x in p.columns if x not in ("_t", "_kind", key)]
    cand = cand.select(key, "_t", "_kind", *[F.lit(None).cast(p.schema[x].dataType).alias(x) for x in cols])
    both = p.select(key, "_t", "_kind", *cols).unionByName(cand).withColumn("_day", F.date_trunc(bucket, "_t"))

    # Level 1: inside the probe's own bucket.  Probes sort before candidates of the
    # same instant, so a match is strictly earlier.
    w_day = (Window.partitionBy(key, "_day").orderBy("_t", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = both.withColumn("_same_day", F.last(F.when(c("_kind") == 1, c("_t")), ignorenulls=True).over(w_day))
    probes_out = both.where(c("_kind") == 0)

    # Level 2: latest candidate in an earlier bucket, from one row per (key, bucket).
    days = candidates.select(c(key), F.date_trunc(bucket, c(cand_time)).alias("_day"), c(cand_time).alias("_t")).groupBy(
        key, "_day").agg(F.max("_t").alias("_day_max"))
    need = probes_out.where(c("_same_day").isNull()).select(key, "_day").distinct().withColumn("_kind", F.lit(0))
    level = (days.withColumn("_kind", F.lit(1)).unionByName(need.withColumn("_day_max", F.lit(None).cast("timestamp")))
             .withColumn("_prev", F.last(F.when(c("_kind") == 1, c("_day_max")), ignorenulls=True).over(
                 Window.partitionBy(key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, -1))))
    earlier = level.where(c("_kind") == 0).select(key, "_day", "_prev")
    joined = probes_out.join(earlier, [key, "_day"], "left")
    return joined.select(key, *cols, F.coalesce(c("_same_day"), c("_prev")).alias(out))
