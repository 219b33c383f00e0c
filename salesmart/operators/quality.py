"""Named data-quality rules: drop, quarantine, audit and key checks.

A rule is a ``(name, Column)`` pair whose predicate must hold.  A NULL result
counts as a failure everywhere, so ``drop_invalid`` and ``rejected_rows``
partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def _holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def all_hold(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [_holds(p) for _, p in rules])


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule."""
    return df.where(all_hold(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Sorted names of the rules a row fails."""
    flags = F.array(*[F.when(~_holds(p), F.lit(name)) for name, p in rules])
    return F.array_sort(F.filter(flags, lambda x: x.isNotNull()))


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with the list of failed rule names."""
    return df.where(~all_hold(rules)).withColumn("failed_rules", failed_rules(rules))


def audit_rules(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: rows where it holds and rows where it fails.

    A single aggregation pass computes every count; nothing is dropped.
    """
    aggs = []
    for i, (_, p) in enumerate(rules):
        aggs.append(F.count_if(_holds(p)).alias(f"p{i}"))
        aggs.append(F.count_if(~_holds(p)).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("rule"),
                 F.col(f"p{i}").alias("passed"), F.col(f"f{i}").alias("failed"))
        for i, (name, _) in enumerate(rules)
    ])
    return counts.select(F.inline(rows))


def rejected_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rejected rows per rule, as ``(rule, rejected)``; one pass over ``df``."""
    counts = df.agg(*[F.count_if(~_holds(p)).alias(f"r{i}") for i, (_, p) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("rejected"))
                     for i, (name, _) in enumerate(rules)])
    return counts.select(F.inline(rows))


def primary_key_violations(df: DataFrame, key: str, dataset: str) -> DataFrame:
    """Key values that are NULL or repeated, with how often they occur."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(dataset).alias("dataset"),
        F.col(key).cast("string").alias("key_value"),
        F.col("occurrences"),
    )


def orphan_keys(fact: DataFrame, references: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Non-null fact keys that match no parent row, with the fact rows carrying each.

    ``references`` are ``(name, fact column, parent, parent key)``.  One pass over the fact
    counts the values of all its keys, so the anti join compares distinct keys only.
    """
    carried = F.array(*[F.struct(F.lit(name).alias("reference"), F.col(key).cast("bigint").alias("orphan_key"))
                        for name, key, _, _ in references])
    keys = (fact.select(F.inline(carried)).where(F.col("orphan_key").isNotNull())
            .groupBy("reference", "orphan_key").agg(F.count(F.lit(1)).alias("fact_rows")))
    parents = [parent.select(F.lit(name).alias("reference"), F.col(key).cast("bigint").alias("orphan_key"))
               for name, _, parent, key in references]
    return keys.join(reduce(DataFrame.unionByName, parents), ["reference", "orphan_key"], "left_anti")
