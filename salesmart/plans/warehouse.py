"""Landing and refreshing the warehouse: raw, cleaned, history, star, marts and audits.

Layout below a warehouse root (any Hadoop-compatible path):

* ``raw/<source>``: every exported row as text, with ``_ingested_at`` and
  ``_source_file``.  Landing skips source files already present, so reruns add
  nothing and a new export adds exactly its rows.
* ``clean/<entity>``, ``star/<table>``, ``marts/<mart>``, ``audits/<audit>``:
  rewritten by every refresh.  The fact is partitioned by order month and is
  written before the marts read it back.
* ``history/<entity>/<version>``: each refresh that applies new snapshots writes
  a new folder and appends it to ``history/<entity>_versions``; an unchanged
  history is not rewritten.  Past versions are never modified.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.history import apply_snapshot, current_rows, history_from_snapshots
from ..sources.lineage import INGESTED_AT, SOURCE_FILE, with_lineage
from ..sources.records import TERMINATED, read_delimited, read_terminated
from ..sources.tables import WAREHOUSE_SOURCES, ExportTables
from ..session import has_table, use_utc
from . import audits, clean, marts, model

c = F.col


def land_source(spark: SparkSession, df: DataFrame, raw_path: str, ingested_at) -> int:
    """Append the rows of source files not yet landed in ``raw_path``; return its row count."""
    source = c("export_file") if "export_file" in df.columns else c("_metadata.file_path")
    stamped = with_lineage(df, source, ingested_at)
    return append_new_files(stamped.select(*[c(x).cast("string").alias(x) for x in df.columns], INGESTED_AT, SOURCE_FILE), raw_path)


def append_new_files(text: DataFrame, raw_path: str) -> int:
    """Append the rows of source files that ``raw_path`` does not hold yet; return its row count."""
    spark = text.sparkSession
    if has_table(spark, raw_path):
        landed = spark.read.parquet(raw_path).select(SOURCE_FILE).distinct()
        text = text.join(landed, SOURCE_FILE, "left_anti")
    text.write.mode("append").parquet(raw_path)
    return spark.read.parquet(raw_path).count()


def ingest_raw_exports(spark: SparkSession, source_root: str, warehouse_root: str,
                       ingested_at="2025-07-01 00:00:00", sources=WAREHOUSE_SOURCES) -> DataFrame:
    """Land every source as a raw all-text table; one row per source with its landed rows."""
    tables = ExportTables(spark, source_root)
    counts = [(name, land_source(spark, tables.table(name), os.path.join(warehouse_root, "raw", name), ingested_at))
              for name in sources]
    return spark.createDataFrame(counts, "source_table string, rows_landed bigint")


def land_text_files(spark: SparkSession, folder: str, columns: dict[str, Sequence[str]], warehouse_root: str,
                    ingested_at="2025-07-01 00:00:00") -> DataFrame:
    """Land delimited text files as raw all-text tables, one per source, and profile what they hold.

    ``folder`` has a folder of files per source and ``columns`` the names of its fields by
    position.  Persons and stores come as records with an end marker, the others tab-separated;
    a tab-separated file whose first record has another width fails the run before its
    source is landed.  A file that is in a raw table already is not landed again.

    Returns per source and column the landed rows, how many hold a value, and their characters.
    """
    profiles = []
    for source, names in columns.items():
        read = read_terminated if source in TERMINATED else read_delimited
        rows, raw_path = read(spark, os.path.join(folder, source), names), os.path.join(warehouse_root, "raw", source)
        append_new_files(rows.withColumn(INGESTED_AT, F.lit(ingested_at).cast("timestamp")), raw_path)
        length = lambda name: F.coalesce(F.length(c(f"`{name}`")), F.lit(0))
        landed = spark.read.parquet(raw_path).agg(F.count("*").alias("rows"), *(
            F.struct(F.count_if(length(n) > 0).alias("filled"), F.coalesce(F.sum(length(n)), F.lit(0)).cast("bigint").alias("characters")).alias(n) for n in names))
        profiles.append(landed.select(F.lit(source).alias("source_table"), "rows", F.inline(F.array(*(
            F.struct(F.lit(n).alias("column_name"), c(f"`{n}`.filled"), c(f"`{n}`.characters")) for n in names)))))
    return reduce(DataFrame.unionByName, profiles).select(
        "source_table", "column_name", c("rows").alias("rows_landed"), c("filled").alias("filled_values"), c("characters").alias("total_characters"))


def _raw(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(warehouse_root, "raw", name)).drop(INGESTED_AT, SOURCE_FILE)


class Warehouse:
    """Paths and readers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def write(self, df: DataFrame, *parts: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a layer table and return it read back, cutting the lineage."""
        path = self.path(*parts)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def current_history(self, entity: str) -> tuple[DataFrame | None, dt.datetime | None]:
        log = self.path("history", f"{entity}_versions")
        if not has_table(self.spark, log):
            return None, None
        row = self.spark.read.parquet(log).orderBy(c("created_at").desc(), c("last_applied").desc()).limit(1).collect()[0]
        return self.spark.read.parquet(row["path"]), row["last_applied"]

    def refresh_history(self, entity: str, snapshots: DataFrame, key: str, untracked: tuple[str, ...] = ()) -> DataFrame:
        """Apply snapshots newer than the last applied one; write a new version only if any.

        Raises ``ValueError`` for a snapshot that was not applied before and is older than
        the last one that was: a history cannot take it in between.
        """
        history, last = self.current_history(entity)
        dates = {r[0] for r in snapshots.select("export_date").distinct().collect()}
        if last is not None:
            log = self.spark.read.parquet(self.path("history", f"{entity}_versions"))
            dates -= {r[0].date() for r in log.select("last_applied").distinct().collect()}
            if late := sorted(d for d in dates if d <= last.date()):
                raise ValueError(f"{entity} exports of {', '.join(map(str, late))} arrived after that of {last.date()} was applied")
        new_dates = sorted(dates)
        if not new_dates:
            return history
        if history is None:
            updated = history_from_snapshots(snapshots.where(c("export_date").isin(new_dates)), [key],
                                             "export_date", untracked)
        else:
            updated = history
            for d in new_dates:
                snap = snapshots.where(c("export_date") == F.lit(d)).drop("export_date")
                updated = apply_snapshot(updated, snap, [key], dt.datetime.combine(d, dt.time()), untracked,
                                         check_order=False)
        version = self.path("history", entity, f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}")
        updated.write.parquet(version)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, now, dt.datetime.combine(d, dt.time())) for d in new_dates],
                                   "path string, created_at timestamp, last_applied timestamp").write.mode(
            "append").parquet(self.path("history", f"{entity}_versions"))
        return self.spark.read.parquet(version)


def refresh_warehouse(spark: SparkSession, source_root: str, warehouse_root: str,
                      ingested_at="2025-07-01 00:00:00") -> DataFrame:
    """Refresh every layer from the exports to the marts; one row per dataset with its rows."""
    wh = Warehouse(spark, warehouse_root)
    counts: list[tuple[str, int]] = []
    landed = ingest_raw_exports(spark, source_root, warehouse_root, ingested_at)
    counts.append(("ingest_raw_exports", landed.count()))

    def keep(name: str, df: DataFrame) -> DataFrame:
        counts.append((name, df.count()))
        return df


    def raw(name: str) -> DataFrame:
        return _raw(spark, warehouse_root, name)

    orders = keep("clean_orders", wh.write(clean.clean_orders(raw("sales_order_header")), "clean", "orders"))
    lines = keep("clean_order_lines", wh.write(clean.clean_order_lines(raw("sales_order_detail")), "clean", "order_lines"))
    customers = keep("clean_customers", wh.write(clean.clean_customers(raw("customer_export")), "clean", "customers"))
    persons = keep("clean_persons", wh.write(clean.clean_persons(raw("person_lines")), "clean", "persons"))
    stores = keep("clean_stores", wh.write(clean.clean_stores(raw("store_lines")), "clean", "stores"))
    territories = keep("clean_territories", wh.write(clean.clean_territories(raw("sales_territory")), "clean", "territories"))
    products = keep("clean_products", wh.write(clean.clean_products(
        raw("product_export"), raw("product_subcategory"), raw("product_category")), "clean", "products"))

    snapshots = keep("customer_snapshot", wh.write(model.customer_snapshot(customers, persons, stores),
                                                   "star", "customer_snapshot"))
    snap_cols = snapshots.select("export_date", *model.SNAPSHOT_COLUMNS)
    c_hist = keep("customer_history", wh.refresh_history("customer", snap_cols, "customer_id"))
    p_hist = keep("product_history", wh.refresh_history("product", products, "product_id", ("modified_date",)))

    dims = {
        "dim_customer": model.dim_customer(current_rows(c_hist)),
        "dim_product": model.dim_product(current_rows(p_hist)),
        "dim_date": model.dim_date(orders),
        "dim_territory": model.dim_territory(territories),
        "dim_salesperson": model.dim_salesperson(orders, persons),
    }
    dims = {name: keep(name, wh.write(df, "star", name)) for name, df in dims.items()}
    fact_df = model.fact_order_lines(lines, orders).withColumn(
        "order_month", (c("order_date_key") / 100).cast("int"))
    # The fact's watched rules are counted while it is written, not by a second scan.
    fact_rules = audits.fact_rules()
    observation = Observation("fact_rules")
    observed = fact_df.observe(observation, F.count(F.lit(1)).alias("rows"), *[
        F.count_if(~F.coalesce(p, F.lit(False))).alias(name) for name, p in fact_rules])
    fact = wh.write(observed, "star", "fact_order_lines", partition_by=("order_month",)).drop("order_month")
    keep("fact_order_lines", fact)
    seen = observation.get
    fact_audit = spark.createDataFrame(
        [("fact_order_lines", name, seen["rows"] - seen[name], seen[name]) for name, _ in fact_rules],
        "dataset string, rule string, passed bigint, failed bigint")

    keep("monthly_revenue", wh.write(marts.monthly_revenue(fact), "marts", "monthly_revenue"))
    keep("product_popularity", wh.write(marts.product_popularity(fact, dims["dim_product"]), "marts", "product_popularity"))
    keep("monthly_territory_sales", wh.write(marts.monthly_territory_sales(fact, dims["dim_territory"]),
                                             "marts", "monthly_territory_sales"))
    keep("salesperson_performance", wh.write(marts.salesperson_performance(
        fact, dims["dim_salesperson"], dims["dim_territory"]), "marts", "salesperson_performance"))
    keep("customer_value", wh.write(marts.customer_value(fact, dims["dim_customer"], dims["dim_territory"]),
                                    "marts", "customer_value"))

    dim_audit = audits.rule_audit(dims, None)
    wh.write(dim_audit.unionByName(fact_audit), "audits", "rule_audit")
    wh.write(audits.primary_key_audit({**dims, "fact_order_lines": fact}), "audits", "primary_key_audit")
    wh.write(audits.foreign_key_audit(dims, fact), "audits", "foreign_key_audit")
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def write_replacing_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` partitioned, replacing only the partitions it holds (a rerun of one as-of date)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def publish_analytics(spark: SparkSession, source_root: str, warehouse_root: str,
                      as_of="2025-07-01 00:00:00") -> DataFrame:
    """Write the analytics tables next to the marts; one row per table with its rows.

    Reads the stored cleaned layer, star and fact of the warehouse (so run
    ``refresh_warehouse`` first).  RFM, trending and recommendations are
    partitioned by their as-of time; publishing the same as-of again replaces
    that partition only.
    """
    from . import analytics, recommend

    wh = Warehouse(spark, warehouse_root)

    def read(*parts: str) -> DataFrame:
        return spark.read.parquet(wh.path(*parts))

    fact = read("star", "fact_order_lines").drop("order_month")
    orders, lines = read("clean", "orders"), read("clean", "order_lines")
    products, customers = read("star", "dim_product"), read("star", "dim_customer")
    tables = ExportTables(spark, source_root)
    reviews = clean.clean_reviews(tables.table("product_review"))
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = wh.path("analytics", name)
        if partition_by:
            write_replacing_partitions(df, path, partition_by)
        else:
            df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        counts.append((name, stored.count()))
        return stored

    raw_orders, raw_lines = _raw(spark, warehouse_root, "sales_order_header"), _raw(spark, warehouse_root,
                                                                                   "sales_order_detail")
    put("quarantine", clean.quarantine_rows(raw_orders, raw_lines))
    put("rejected_counts", clean.rejected_counts_per_rule(raw_orders, raw_lines))
    put("online_orders", analytics.online_orders(orders, lines))
    put("daily_sales_summary", analytics.daily_sales_summary(fact, products, customers))
    put("product_performance", analytics.product_performance(fact, reviews, products))
    as_of_date = str(as_of)[:10]
    put("customer_rfm", analytics.customer_rfm(fact, as_of_date).withColumn(
        "as_of", F.lit(as_of_date).cast("date")), ("as_of",))
    trending = put("trending_products", analytics.trending_products(
        lines, orders, reviews, tables.table("cart_item"), products, as_of), ("computed_at",))
    current = trending.where(c("computed_at") == F.lit(as_of).cast("timestamp"))
    put("recommendations", recommend.recommend_products(fact, customers, current).withColumn(
        "computed_at", F.lit(as_of).cast("timestamp")), ("computed_at",))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")
