"""Access to exported tables stored as one Parquet dataset per entity."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc

# The nine exports the warehouse loads, in load order.
WAREHOUSE_SOURCES = (
    "sales_order_header",
    "sales_order_detail",
    "customer_export",
    "person_lines",
    "store_lines",
    "product_export",
    "sales_territory",
    "product_category",
    "product_subcategory",
)


class ExportTables:
    """Lazily opened tables below one folder (``<root>/<name>.parquet``).

    Opening a table is a metadata read; nothing is scanned until an action, so
    column pruning and filters still reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    __getitem__ = table
