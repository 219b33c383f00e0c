"""Column profiles of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank strings and exact distinct values of every column.

    One pass computes row, NULL and blank counts for all columns.  Distinct
    counts are computed by stacking ``(column, value)`` pairs and counting
    distinct pairs per column, so no single aggregation buffer holds a whole
    column's distinct values.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(cols):
        col = F.col(name)
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        if isinstance(df.schema[name].dataType, StringType):
            aggs.append(F.count_if(col.isNotNull() & col.rlike(r"^\s*$")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    counts = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"),
                 F.col(f"n{i}").alias("null_count"), F.col(f"b{i}").alias("blank_count"))
        for i, name in enumerate(cols)])))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
        for name in cols]))).where(F.col("value").isNotNull())
    distinct = stacked.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return counts.join(distinct, on="column_name", how="left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "blank_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"))
