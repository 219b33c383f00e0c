"""Materialising intermediate results that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_dir


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used for small aggregates that a job reads several times: they are computed
    once, and a lost executor never forces their whole lineage to be recomputed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
