"""Lineage columns stamped on every raw row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"


def with_lineage(df: DataFrame, source: Column, ingested_at) -> DataFrame:
    """Add the ingestion time (a value given to the run) and the source path."""
    return df.withColumn(INGESTED_AT, F.lit(ingested_at).cast("timestamp")).withColumn(SOURCE_FILE, source)
