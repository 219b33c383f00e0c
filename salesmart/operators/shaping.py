"""Selecting, typing, renaming, filtering and declaring the shape of DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Conform = tuple[str, str, str]  # (source column, target type, output name)


def conform(df: DataFrame, spec: Sequence[Conform]) -> DataFrame:
    """Select, cast and rename; columns not listed are dropped.

    Casts use ``try_cast``, so a value that does not fit becomes NULL instead of
    failing the job under ANSI mode.
    """
    return df.select(*[F.col(src).try_cast(t).alias(name) for src, t, name in spec])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate (a Column or a SQL expression) is true."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def enforce_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Reorder and cast ``df`` to a declared schema given as DDL.

    Every declared column must exist in ``df``; extra columns are dropped.
    """
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def flatten_hierarchy(leaf: DataFrame, levels: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chained left lookups: each level joins on a key produced by the level before.

    ``levels`` holds ``(parent, leaf_key, parent_key)``; keys are compared as
    integers so that ``'05'`` matches ``'5'``.  Parents must be unique on their
    key, so rows never multiply.
    """
    out = leaf
    for i, (parent, leaf_key, parent_key) in enumerate(levels):
        tag = f"_h{i}"
        p = parent.withColumn(tag, F.trim(F.col(parent_key)).try_cast("int")).drop(parent_key)
        out = out.join(p, F.trim(out[leaf_key].cast("string")).try_cast("int") == p[tag], "left").drop(tag)
    return out
