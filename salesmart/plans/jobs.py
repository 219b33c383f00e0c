"""Jobs: each takes a session and the folder holding the exports.

``SalesModel`` opens the exports once and derives every layer lazily, so a job
only plans the part of the model it needs; Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import latest_snapshot, newest
from ..operators.profile import column_profile
from ..session import new_run_dir
from ..sources.records import read_person_records, read_store_records
from ..sources.tables import ExportTables
from ..streaming import events as ev
from . import analytics, audits, clean, marts, model, recommend, revenue


class SalesModel:
    """All layers of the sales warehouse, derived lazily from one export folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = ExportTables(spark, root)

    def raw(self, name: str) -> DataFrame:
        return self.tables.table(name)

    # cleaned layer
    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.raw("sales_order_header"))

    @cached_property
    def lines(self) -> DataFrame:
        return clean.clean_order_lines(self.raw("sales_order_detail"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw("customer_export"))

    @cached_property
    def persons(self) -> DataFrame:
        return clean.clean_persons(self.raw("person_lines"))

    @cached_property
    def stores(self) -> DataFrame:
        return clean.clean_stores(self.raw("store_lines"))

    @cached_property
    def territories(self) -> DataFrame:
        return clean.clean_territories(self.raw("sales_territory"))

    @cached_property
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw("product_export"), self.raw("product_subcategory"),
                                    self.raw("product_category"))

    @cached_property
    def reviews(self) -> DataFrame:
        return clean.clean_reviews(self.raw("product_review"))

    # star schema
    @cached_property
    def snapshots(self) -> DataFrame:
        return model.customer_snapshot(self.customers, self.persons, self.stores)

    @cached_property
    def customer_history(self) -> DataFrame:
        return model.customer_history(self.snapshots)

    @cached_property
    def product_history(self) -> DataFrame:
        return model.product_history(self.products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(latest_snapshot(model.customer_snapshot(newest(self.customers), self.persons, self.stores), ["customer_id"], "export_date"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(latest_snapshot(newest(self.products), ["product_id"], "export_date"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.orders)

    @cached_property
    def dim_territory(self) -> DataFrame:
        return model.dim_territory(self.territories)

    @cached_property
    def dim_salesperson(self) -> DataFrame:
        return model.dim_salesperson(self.orders, self.persons)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_order_lines(self.lines, self.orders)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return analytics.latest_order_revision(self.raw("sales_order_header"))

    @cached_property
    def events(self) -> DataFrame:
        return self.raw("interaction_events")

    def dims(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_date": self.dim_date, "dim_product": self.dim_product,
                "dim_territory": self.dim_territory, "dim_salesperson": self.dim_salesperson}

    def register_views(self, prefix: str = "") -> list[str]:
        """Name every layer as a temporary view, so it can be queried with SQL."""
        layers = ("orders", "lines", "customers", "persons", "stores", "territories", "products", "reviews",
                  "snapshots", "customer_history", "product_history", "dim_customer", "dim_product", "dim_date",
                  "dim_territory", "dim_salesperson", "fact")
        names = []
        for layer in layers:
            getattr(self, layer).createOrReplaceTempView(prefix + layer)
            names.append(prefix + layer)
        return names

    def trending(self, as_of="2025-07-01 00:00:00") -> DataFrame:
        return analytics.trending_products(self.lines, self.orders, self.reviews, self.raw("cart_item"), self.dim_product, as_of)


def clean_orders(spark, root):
    return SalesModel(spark, root).orders


def clean_order_lines(spark, root):
    return SalesModel(spark, root).lines


def clean_customers(spark, root):
    return SalesModel(spark, root).customers


def clean_persons(spark, root):
    return SalesModel(spark, root).persons


def clean_stores(spark, root):
    return SalesModel(spark, root).stores


def clean_territories(spark, root):
    return SalesModel(spark, root).territories


def clean_products(spark, root):
    return SalesModel(spark, root).products


def clean_reviews(spark, root):
    return SalesModel(spark, root).reviews


def read_person_lines(spark, root):
    return read_person_records(SalesModel(spark, root).raw("person_lines"))


def read_store_lines(spark, root):
    return read_store_records(SalesModel(spark, root).raw("store_lines"))


def quarantine_rejected_rows(spark, root):
    m = SalesModel(spark, root)
    return clean.quarantine_rows(m.raw("sales_order_header"), m.raw("sales_order_detail"))


def customer_snapshot(spark, root):
    return SalesModel(spark, root).snapshots


def customer_history(spark, root):
    return SalesModel(spark, root).customer_history


def product_history(spark, root):
    return SalesModel(spark, root).product_history


def dim_customer(spark, root):
    return SalesModel(spark, root).dim_customer


def dim_product(spark, root):
    return SalesModel(spark, root).dim_product


def dim_date(spark, root):
    return SalesModel(spark, root).dim_date


def dim_territory(spark, root):
    return SalesModel(spark, root).dim_territory


def dim_salesperson(spark, root):
    return SalesModel(spark, root).dim_salesperson


def fact_order_lines(spark, root):
    return SalesModel(spark, root).fact


def monthly_revenue(spark, root):
    return marts.monthly_revenue(SalesModel(spark, root).fact)


def product_popularity(spark, root):
    m = SalesModel(spark, root)
    return marts.product_popularity(m.fact, m.dim_product)


def monthly_territory_sales(spark, root):
    m = SalesModel(spark, root)
    return marts.monthly_territory_sales(m.fact, m.dim_territory)


def salesperson_performance(spark, root):
    m = SalesModel(spark, root)
    return marts.salesperson_performance(m.fact, m.dim_salesperson, m.dim_territory)


def customer_value(spark, root):
    m = SalesModel(spark, root)
    return marts.customer_value(m.fact, m.dim_customer, m.dim_territory)


def latest_order_revision(spark, root):
    return SalesModel(spark, root).latest_orders


def order_fulfilment_lag(spark, root):
    return analytics.order_fulfilment_lag(SalesModel(spark, root).latest_orders)


def header_amounts_monthly(spark, root):
    return analytics.header_amounts_monthly(SalesModel(spark, root).latest_orders)


def order_total_reconciliation(spark, root):
    m = SalesModel(spark, root)
    return analytics.order_total_reconciliation(m.latest_orders, m.lines)


def late_arriving_lines(spark, root):
    m = SalesModel(spark, root)
    lines = clean.clean_order_lines(m.raw("sales_order_detail"), extra=("export_file",))
    return analytics.late_arriving_lines(model.fact_order_lines(lines, m.orders, extra=("line_export_date",)))


def customer_cohort_retention(spark, root):
    return analytics.customer_cohort_retention(SalesModel(spark, root).fact)


def new_vs_returning_revenue(spark, root):
    return analytics.new_vs_returning_revenue(SalesModel(spark, root).fact)


def territory_year_over_year(spark, root):
    return analytics.territory_year_over_year(SalesModel(spark, root).fact)


def salesperson_monthly_rank(spark, root):
    return analytics.salesperson_monthly_rank(SalesModel(spark, root).fact)


def top_customers_per_territory(spark, root):
    return analytics.top_customers_per_territory(SalesModel(spark, root).fact)


def channel_monthly_mix(spark, root):
    return analytics.channel_monthly_mix(SalesModel(spark, root).fact)


def approx_monthly_active_customers(spark, root):
    return analytics.approx_monthly_active_customers(SalesModel(spark, root).fact)


def order_value_percentiles(spark, root):
    return analytics.order_value_percentiles(SalesModel(spark, root).fact)


def category_revenue_trend(spark, root):
    m = SalesModel(spark, root)
    return analytics.category_revenue_trend(m.fact, m.dim_product)


def territory_aov_trend(spark, root):
    m = SalesModel(spark, root)
    return analytics.territory_aov_trend(m.fact, m.dim_customer)


def daily_sales_summary(spark, root):
    m = SalesModel(spark, root)
    return analytics.daily_sales_summary(m.fact, m.dim_product, m.dim_customer)


def price_realization(spark, root):
    m = SalesModel(spark, root)
    return analytics.price_realization(m.fact, m.dim_product)


def promotion_impact(spark, root):
    return analytics.promotion_impact(SalesModel(spark, root).fact)


def top_products(spark, root):
    m = SalesModel(spark, root)
    return analytics.top_products(m.fact, m.dim_product)


def product_performance(spark, root):
    m = SalesModel(spark, root)
    return analytics.product_performance(m.fact, m.reviews, m.dim_product)


def offer_products(spark, root):
    m = SalesModel(spark, root)
    return analytics.offer_products(m.lines, m.dim_product)


def online_orders(spark, root):
    m = SalesModel(spark, root)
    return analytics.online_orders(m.orders, m.lines)


def cart_item_details(spark, root):
    m = SalesModel(spark, root)
    return analytics.cart_item_details(m.raw("cart_item"), m.dim_product)


def review_ratings(spark, root):
    m = SalesModel(spark, root)
    return analytics.review_ratings(m.reviews, m.dim_product)


def lowest_rated_products(spark, root):
    m = SalesModel(spark, root)
    return analytics.lowest_rated_products(m.reviews, m.dim_product)


def product_price_changes(spark, root):
    return analytics.product_price_changes(SalesModel(spark, root).product_history)


def product_as_of(spark, root, at="2025-03-15 00:00:00"):
    return analytics.product_as_of(SalesModel(spark, root).product_history, at)


def snapshot_change_log(spark, root):
    return analytics.snapshot_change_log(SalesModel(spark, root).products)


def sales_at_historical_attributes(spark, root):
    m = SalesModel(spark, root)
    return analytics.sales_at_historical_attributes(m.fact, m.product_history)


def customer_rfm(spark, root, as_of="2025-07-01"):
    return analytics.customer_rfm(SalesModel(spark, root).fact, as_of)


def approx_customer_rfm(spark, root, as_of="2025-07-01"):
    return analytics.customer_rfm(SalesModel(spark, root).fact, as_of, exact=False)


def rfm_segment_share(spark, root):
    return analytics.rfm_segment_share(customer_rfm(spark, root))


def customer_segment_transitions(spark, root):
    return analytics.customer_segment_transitions(SalesModel(spark, root).fact)


def trending_products(spark, root, as_of="2025-07-01 00:00:00"):
    return SalesModel(spark, root).trending(as_of)


def trending_comparison(spark, root):
    return analytics.trending_comparison(SalesModel(spark, root).trending())


def raw_column_profile(spark, root):
    m = SalesModel(spark, root)
    return column_profile(m.raw("sales_order_header"), "sales_order_header").unionByName(
        column_profile(m.raw("sales_order_detail"), "sales_order_detail"))


def rule_audit(spark, root):
    m = SalesModel(spark, root)
    return audits.rule_audit(m.dims(), m.fact)


def primary_key_audit(spark, root):
    m = SalesModel(spark, root)
    return audits.primary_key_audit({**m.dims(), "fact_order_lines": m.fact})


def foreign_key_audit(spark, root):
    m = SalesModel(spark, root)
    return audits.foreign_key_audit(m.dims(), m.fact)


def sales_cube(spark, root):
    m = SalesModel(spark, root)
    return revenue.sales_cube(m.fact, m.dim_product, m.dim_territory)


def revenue_bridge(spark, root):
    m = SalesModel(spark, root)
    return revenue.revenue_bridge(m.raw("sales_order_header"), m.raw("sales_order_detail"))


def purchase_reasons(spark, root):
    m = SalesModel(spark, root)
    return revenue.purchase_reasons(m.orders, m.lines, m.raw("sales_order_reason"), m.raw("sales_reason"))


def copurchase_pairs(spark, root):
    return recommend.copurchase_pairs(SalesModel(spark, root).fact)


def recommend_products(spark, root):
    m = SalesModel(spark, root)
    return recommend.recommend_products(m.fact, m.dim_customer, m.trending())


def learned_recommendations(spark, root):
    """Learned picks; the report of their recall against popularity is written below the shared folder."""
    m = SalesModel(spark, root)
    picks, report = recommend.learned_recommendations(m.events, m.fact)
    schema = ("picks string, validation_recall_open double, validation_recall_popular double, recall_model double, "
              "recall_popularity double, coefficients map<string,double>")
    spark.createDataFrame([report], schema).write.parquet(new_run_dir(spark, "learned-recommendations-report"))
    return picks


def interaction_features(spark, root):
    return ev.interaction_features(SalesModel(spark, root).events)


def deduplicate_events(spark, root):
    return ev.first_arrivals(SalesModel(spark, root).events)


def late_event_report(spark, root):
    return ev.late_events(ev.first_arrivals(SalesModel(spark, root).events))


def latest_customer_features(spark, root):
    return ev.latest_features(ev.interaction_features(SalesModel(spark, root).events))


def point_in_time_features(spark, root):
    return ev.point_in_time_features(SalesModel(spark, root).events)


def interaction_conversion(spark, root):
    return ev.interaction_conversion(SalesModel(spark, root).events)


def approx_product_reach(spark, root):
    return ev.approx_product_reach(SalesModel(spark, root).events)


def ingest_raw_exports(spark, root, ingested_at="2025-07-01 00:00:00"):
    from . import warehouse
    return warehouse.ingest_raw_exports(spark, root, new_run_dir(spark, "warehouse"), ingested_at)


def refresh_warehouse(spark, root, ingested_at="2025-07-01 00:00:00"):
    from . import warehouse
    return warehouse.refresh_warehouse(spark, root, new_run_dir(spark, "warehouse"), ingested_at)


def customer_geography(spark, root):
    m = SalesModel(spark, root)
    return analytics.customer_geography(m.dim_customer, m.persons, m.dim_territory, m.raw("address_export"), m.raw("state_province"))


def feature_versions(spark, root, version="v1", reference_time="2025-07-01 00:00:00", rfm_as_of="2025-07-01",
                     store=None):
    """Publish a version in the feature store at ``store``, which keeps earlier ones; without it, in a new store."""
    from . import feature_store
    m = SalesModel(spark, root)
    interaction = ev.interaction_features(m.events)
    rfm = analytics.customer_rfm(m.fact, rfm_as_of)
    return feature_store.feature_versions(spark, interaction, rfm, store or new_run_dir(spark, "features"), version,
                                          reference_time, rfm_as_of)
