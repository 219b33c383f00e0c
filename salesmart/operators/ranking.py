"""Ranks over whole tables and top-k per group, without single-task windows.

A plain ``dense_rank().over(Window.orderBy(...))`` moves every row into one
task.  ``global_dense_rank`` instead ranks the distinct sort keys inside
value buckets cut on the leading measure, then offsets each bucket by the
number of distinct keys in the buckets before it.  Equal leading values
always land in the same bucket, so the result is exact; a hot value is
collapsed by the distinct step before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .quantiles import count_above, count_below

Order = tuple[str, bool]  # (column, descending)


def _sort_expr(name: str, descending: bool) -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _bucket_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_dense_rank(df: DataFrame, order: Sequence[Order], rank_col: str,
                      buckets: int | None = None, cut_lineage: bool = True) -> DataFrame:
    """``df`` plus the dense rank of each row over all rows in ``order``.

    NULLs sort last; rows tie only when every ordering column is equal.
    """
    names = [n for n, _ in order]
    lead, lead_desc = order[0]
    buckets = buckets or _bucket_count(df)
    if cut_lineage:
        # The input is read twice (cut points, then ranks); materialise it once
        # in the shared checkpoint folder instead of recomputing its plan.
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    keys = df.select(*names).distinct()

    lead_num = F.col(lead).cast("double")
    cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        found = keys.where(F.col(lead).isNotNull()).select(lead_num.alias("_v")).approxQuantile(
            "_v", probs, 0.0005)
        cuts = sorted(set(found))
    if cuts:
        passed = (count_above if lead_desc else count_below)(F.lit(cuts), lead_num)
        bucket = F.when(F.col(lead).isNull(), F.lit(len(cuts) + 1)).otherwise(passed)
    else:
        bucket = F.when(F.col(lead).isNull(), F.lit(1)).otherwise(F.lit(0))

    keyed = keys.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*[_sort_expr(n, d) for n, d in order])
    local = keyed.withColumn("_local", F.row_number().over(within))
    sizes = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    ranked = local.join(offsets.select("_bucket", "_offset"), on="_bucket").select(
        *[F.col(n).alias(f"_k_{n}") for n in names],
        (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))
    cond = reduce(lambda a, b: a & b, [df[n].eqNullSafe(ranked[f"_k_{n}"]) for n in names])
    return df.join(ranked, cond, "inner").drop(*[f"_k_{n}" for n in names])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Order | Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k; ``order`` also takes sort expressions.

    The filter on ``row_number`` lets Spark apply the limit in each map task
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*[o if isinstance(o, Column) else _sort_expr(*o) for o in order])
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
