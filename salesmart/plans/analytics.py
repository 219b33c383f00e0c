"""Analytics over the star schema: trends, cohorts, RFM, trending and audits of orders.

Every function takes DataFrames of the model (``fact``, dimensions, cleaned
tables) and returns a DataFrame.  Measures are aggregated on keys first and
labels are attached afterwards, so lookups work on aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import average_order_value
from ..functions.parsing import export_date, parse_int, parse_timestamp
from ..operators.history import rows_as_of, snapshot_positions
from ..operators.quantiles import count_above, count_below, cut_points, distributed_cut_points
from ..operators.materialise import materialise
from ..operators.ranking import top_k_per_group
from .clean import order_rules, type_orders
from ..operators.quality import drop_invalid
from .model import key_date, order_month

c = F.col
DEC = "decimal(29,4)"


def _ratio(num, den):
    """``num / den`` as a double; NULL when the denominator is NULL or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def _sum_net(name: str = "net_revenue"):
    return F.sum("net_sales_amount").cast(DEC).alias(name)


# ---------------------------------------------------------------- order headers

def latest_order_revision(raw_orders: DataFrame) -> DataFrame:
    """One cleaned header per order: latest modified date, then revision, then export."""
    typed = drop_invalid(type_orders(raw_orders, extra=("modified_date", "export_file")), order_rules())
    # After the three ranking columns, every output column breaks remaining
    # ties, so reruns keep the same row even when revisions disagree.
    tiebreak = ("order_date", "due_date", "ship_date", "status", "online_order_flag", "customer_id",
                "sales_person_id", "territory_id", "sub_total", "tax_amt", "freight", "total_due")
    newest = top_k_per_group(typed, ["sales_order_id"], [
        c("modified_date").desc_nulls_last(), c("revision_number").desc_nulls_last(),
        c("export_file").desc_nulls_last(), *[c(t).desc_nulls_last() for t in tiebreak]], 1)
    return newest.select(
        "sales_order_id", "revision_number", "order_date", "due_date", "ship_date", "status",
        "online_order_flag", "customer_id", "sales_person_id", "territory_id", "sub_total", "tax_amt",
        "freight", "total_due")


def order_fulfilment_lag(latest: DataFrame) -> DataFrame:
    """Shipped orders, mean and longest whole days to ship and late shipments."""
    shipped = latest.where(c("order_date").isNotNull() & c("ship_date").isNotNull()).select(
        F.trunc(F.to_date("order_date"), "month").alias("month_start_date"), "territory_id",
        F.datediff(F.to_date("ship_date"), F.to_date("order_date")).alias("days"),
        F.coalesce(c("ship_date") > c("due_date"), F.lit(False)).alias("late"))
    return shipped.groupBy("month_start_date", "territory_id").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.avg("days").cast("double").alias("avg_days_to_ship"),
        F.max("days").cast("int").alias("max_days_to_ship"),
        F.count_if("late").alias("late_orders"))


def header_amounts_monthly(latest: DataFrame) -> DataFrame:
    """Header subtotal, tax, freight and total due per order month."""
    amounts = ("sub_total", "tax_amt", "freight", "total_due")
    any_null = c(amounts[0]).isNull()
    for a in amounts[1:]:
        any_null = any_null | c(a).isNull()
    return latest.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *[F.sum(a).cast(DEC).alias(a) for a in amounts],
        F.count_if(any_null).alias("null_amount_orders"))


def order_total_reconciliation(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose subtotal is missing or differs from the sum of their line totals."""
    per_order = lines.dropDuplicates().groupBy("sales_order_id").agg(
        F.sum("line_total").cast(DEC).alias("lines_total"),
        F.count_if(c("line_total").isNull()).alias("null_line_totals"),
        F.count(F.lit(1)).alias("line_count"))
    joined = latest.select("sales_order_id", "sub_total").join(per_order, "sales_order_id", "inner")
    lines_total = F.coalesce(c("lines_total"), F.lit(0).cast(DEC))
    bad = c("sub_total").isNull() | (c("null_line_totals") > 0) | (c("sub_total") != lines_total)
    return joined.where(bad).select(
        "sales_order_id", "sub_total", lines_total.alias("lines_total"), "null_line_totals", "line_count",
        (c("sub_total") - lines_total).cast("decimal(30,4)").alias("difference"))


def late_arriving_lines(fact_with_export: DataFrame) -> DataFrame:
    """Per order month, lines exported after the month ended."""
    month = order_month()
    rows = fact_with_export.withColumn("month_start_date", month).where(
        c("line_export_date") > F.last_day(c("month_start_date")))
    return rows.groupBy("month_start_date").agg(
        F.count(F.lit(1)).alias("late_lines"), _sum_net("late_net"),
        F.max("line_export_date").alias("latest_export_date"))


# ---------------------------------------------------------------- fact analytics

def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month_start_date", order_month())


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first order month and how many order in each later month."""
    active = _with_month(fact.where(c("customer_key").isNotNull())).select(
        "customer_key", "month_start_date").distinct()
    first = Window.partitionBy("customer_key")
    active = active.withColumn("cohort_month", F.min("month_start_date").over(first))
    offsets = active.withColumn("month_offset", F.months_between("month_start_date", "cohort_month").cast("int"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(c("month_offset") == 0, c("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (c("active_customers") / c("cohort_size")).cast("double").alias("retention"))


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Per order month: first-time against returning customers and their net."""
    per = _with_month(fact.where(c("customer_key").isNotNull())).groupBy(
        "customer_key", "month_start_date").agg(F.sum("net_sales_amount").alias("net"))
    per = per.withColumn("is_new", c("month_start_date") == F.min("month_start_date").over(
        Window.partitionBy("customer_key")))
    zero = F.lit(0).cast(DEC)
    return per.groupBy("month_start_date").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~c("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(c("is_new"), c("net"))).cast(DEC), zero).alias("new_net"),
        F.coalesce(F.sum(F.when(~c("is_new"), c("net"))).cast(DEC), zero).alias("returning_net"))


def territory_year_over_year(fact: DataFrame) -> DataFrame:
    """Net per order territory and year against the same territory's previous year."""
    yearly = materialise(fact.groupBy(
        "territory_key", (c("order_date_key") / 10000).cast("int").alias("year_number")).agg(_sum_net()))
    prev = yearly.select(c("territory_key").alias("_pk"), (c("year_number") + 1).alias("_py"),
                         c("net_revenue").alias("previous_year_net"))
    joined = yearly.join(prev, c("territory_key").eqNullSafe(c("_pk")) & (c("year_number") == c("_py")), "left")
    return joined.select("territory_key", "year_number", "net_revenue", "previous_year_net",
                         _ratio(c("net_revenue") - c("previous_year_net"), c("previous_year_net")).alias("growth"))


def salesperson_monthly_rank(fact: DataFrame) -> DataFrame:
    """Monthly net per salesperson with the dense rank within the month."""
    monthly = _with_month(fact.where(c("salesperson_key").isNotNull())).groupBy(
        "month_start_date", "salesperson_key").agg(
        _sum_net(), F.count_distinct("sales_order_id").alias("order_count"))
    w = Window.partitionBy("month_start_date").orderBy(c("net_revenue").desc_nulls_last())
    return monthly.withColumn("month_rank", F.dense_rank().over(w))


def top_customers_per_territory(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net in each order territory."""
    per = fact.where(c("customer_key").isNotNull()).groupBy("territory_key", "customer_key").agg(_sum_net())
    top = top_k_per_group(per, ["territory_key"], [("net_revenue", True), ("customer_key", False)], k)
    return top.select("territory_key", c("position").cast("int").alias("position"), "customer_key",
                      "net_revenue")


def channel_monthly_mix(fact: DataFrame) -> DataFrame:
    """Online, offline and unknown-channel orders and net per order month."""
    channel = (F.when(c("online_order_flag"), F.lit("online"))
               .when(~c("online_order_flag"), F.lit("offline")).otherwise(F.lit("unknown")))
    per = _with_month(fact).groupBy("month_start_date", channel.alias("channel")).agg(
        F.count_distinct("sales_order_id").alias("order_count"), _sum_net())
    total = F.sum("net_revenue").over(Window.partitionBy("month_start_date"))
    return per.withColumn("net_share", _ratio(c("net_revenue"), total))


def approx_monthly_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per order month."""
    return _with_month(fact.where(c("customer_key").isNotNull())).groupBy("month_start_date").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("active_customers"))


def order_value_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value per year."""
    orders = fact.groupBy((c("order_date_key") / 10000).cast("int").alias("year_number"), "sales_order_id").agg(
        F.sum("net_sales_amount").alias("value")).where(c("value").isNotNull())
    q = F.percentile_approx(c("value").cast("double"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return orders.groupBy("year_number").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q")).select(
        "year_number", "order_count", c("q")[0].alias("p50"), c("q")[1].alias("p90"), c("q")[2].alias("p99"))


def category_revenue_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly net per product category, its share of the month and change from last month."""
    per = _with_month(fact).groupBy("month_start_date", "product_key").agg(
        F.sum("net_sales_amount").alias("net"))
    dim = products.select(c("product_key").alias("_pk"), "product_category_name")
    monthly = materialise(per.join(dim, c("product_key") == c("_pk"), "left")
                          .groupBy("month_start_date", "product_category_name").agg(
                              F.sum("net").cast(DEC).alias("net_revenue")))
    share = _ratio(c("net_revenue"), F.sum("net_revenue").over(Window.partitionBy("month_start_date")))
    prev = monthly.select(F.add_months("month_start_date", 1).alias("_pm"), c("product_category_name").alias("_pc"),
                          c("net_revenue").alias("previous_month_net"))
    joined = monthly.withColumn("share_of_month", share).join(
        prev, (c("month_start_date") == c("_pm")) & c("product_category_name").eqNullSafe(c("_pc")), "left")
    return joined.select("month_start_date", "product_category_name", "net_revenue", "share_of_month",
                         "previous_month_net",
                         _ratio(c("net_revenue") - c("previous_month_net"), c("previous_month_net")).alias("change_pct"))


def territory_aov_trend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Average order value per order month and customer territory."""
    per = _with_month(fact).groupBy("month_start_date", "customer_key", "sales_order_id").agg(
        F.sum("net_sales_amount").alias("net"))
    dim = customers.select(c("customer_key").alias("_ck"), c("territory_id").alias("customer_territory_id"))
    joined = per.join(dim, c("customer_key") == c("_ck"), "left")
    out = joined.groupBy("month_start_date", "customer_territory_id").agg(
        F.count_distinct("sales_order_id").alias("order_count"), F.sum("net").cast(DEC).alias("net_revenue"))
    return out.withColumn("avg_order_value", average_order_value(c("net_revenue"), c("order_count")))


def daily_sales_summary(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily net, orders and average order value by category and customer territory."""
    per = fact.groupBy("order_date_key", "product_key", "customer_key", "sales_order_id").agg(
        F.sum("net_sales_amount").alias("net"))
    pdim = products.select(c("product_key").alias("_pk"), "product_category_name")
    cdim = customers.select(c("customer_key").alias("_ck"), c("territory_id").alias("customer_territory_id"))
    joined = (per.join(pdim, c("product_key") == c("_pk"), "left")
              .join(cdim, c("customer_key") == c("_ck"), "left"))
    out = joined.groupBy(key_date("order_date_key").alias("order_date"), "product_category_name",
                         "customer_territory_id").agg(
        F.sum("net").cast(DEC).alias("net_revenue"), F.count_distinct("sales_order_id").alias("order_count"))
    return out.withColumn("avg_order_value", average_order_value(c("net_revenue"), c("order_count")))


def price_realization(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per unit sold against the current list price."""
    per = fact.where(c("net_sales_amount").isNotNull() & c("order_qty").isNotNull()).groupBy("product_key").agg(
        F.sum("order_qty").alias("units"), _sum_net())
    dim = products.select(c("product_key").alias("_pk"), "list_price")
    joined = per.join(dim, c("product_key") == c("_pk"), "inner")
    npu = _ratio(c("net_revenue"), c("units"))
    return joined.select(c("_pk").alias("product_key"), "list_price", "units", "net_revenue",
                         npu.alias("net_per_unit"), _ratio(npu, c("list_price")).alias("realization"))


def promotion_impact(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per special offer, with each offer's share of net."""
    per = fact.groupBy("special_offer_id").agg(
        F.count_distinct("sales_order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("gross_sales_amount").cast(DEC).alias("gross_revenue"),
        F.sum("discount_amount").cast(DEC).alias("discount_amount"),
        _sum_net(),
        F.avg(c("unit_price_discount").cast("double")).alias("avg_discount_rate"))
    total = F.sum("net_revenue").over(Window.partitionBy())
    return per.select("special_offer_id", "order_count", "line_count", "units", "gross_revenue",
                      "discount_amount", "net_revenue", "avg_discount_rate",
                      _ratio(c("net_revenue"), c("order_count")).alias("net_per_order"),
                      _ratio(c("net_revenue"), total).alias("net_share"))


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by net revenue and top ``k`` by units.

    ``orderBy().limit()`` runs as a per-task top-k followed by a merge of
    ``k`` rows per task, so no task sorts the whole table.
    """
    per = materialise(fact.where(c("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("net_sales_amount").cast(DEC).alias("revenue"), F.sum("order_qty").cast(DEC).alias("units")))
    parts = []
    for metric in ("revenue", "units"):
        top = per.select("product_key", c(metric).alias("value")).orderBy(
            c("value").desc_nulls_last(), c("product_key").asc()).limit(k)
        w = Window.orderBy(c("value").desc_nulls_last(), c("product_key").asc())
        parts.append(top.select(F.lit(metric).alias("metric"), F.row_number().over(w).alias("position"),
                                "product_key", "value"))
    both = parts[0].unionByName(parts[1])
    names = products.select(c("product_key").alias("_pk"), "product_name")
    return both.join(names, c("product_key") == c("_pk"), "left").select(
        "metric", c("position").cast("int").alias("position"), "product_key", "product_name", "value")


def product_performance(fact: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per current product: units, gross, discount, net and the mean review rating."""
    sales = fact.groupBy("product_key").agg(
        F.sum("order_qty").alias("units_sold"),
        F.sum("gross_sales_amount").cast(DEC).alias("gross_revenue"),
        F.sum("discount_amount").cast(DEC).alias("discount_amount"), _sum_net())
    rated = reviews.groupBy(c("product_id").alias("_rid")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg(c("rating").cast("double")).alias("avg_rating"))
    joined = (products.select("product_key", "product_name", "product_category_name")
              .join(sales, "product_key", "left")
              .join(rated, c("product_key") == c("_rid"), "left"))
    return joined.select("product_key", "product_name", "product_category_name", "units_sold", "gross_revenue",
                         "discount_amount", "net_revenue",
                         F.coalesce(c("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
                         "avg_rating")


def offer_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Offer-product pairs seen on cleaned lines, with their discount range."""
    pairs = lines.where(c("product_id").isNotNull()).groupBy("special_offer_id", "product_id").agg(
        F.min("unit_price_discount").alias("min_discount_rate"),
        F.max("unit_price_discount").alias("max_discount_rate"),
        F.count(F.lit(1)).alias("line_count"))
    names = products.select(c("product_key").alias("_pk"), "product_name")
    return pairs.join(names, c("product_id") == c("_pk"), "left").select(
        "special_offer_id", "product_id", "product_name", "min_discount_rate", "max_discount_rate", "line_count")


def online_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned headers merged with their lines, online channel only."""
    h = orders.where(c("online_order_flag")).select(
        "sales_order_id", "order_date", "customer_id", "territory_id", "status")
    return lines.join(h, "sales_order_id", "inner").select(
        "sales_order_id", "sales_order_detail_id", "order_date", "customer_id", "territory_id", "status",
        "product_id", "special_offer_id", "order_qty", "unit_price", "unit_price_discount", "line_total")


def cart_item_details(cart: DataFrame, products: DataFrame) -> DataFrame:
    """Cart items with typed quantity and date and the current product's details."""
    from ..functions.parsing import parse_int
    typed = cart.select(
        c("shopping_cart_item_id").cast("bigint").alias("shopping_cart_item_id"), "shopping_cart_id",
        c("product_id").cast("bigint").alias("product_id"), parse_int("quantity").alias("quantity"),
        parse_timestamp("date_created").alias("date_created"))
    dim = products.select(c("product_key").alias("_pk"), "product_name", "list_price", "product_category_name")
    return typed.join(dim, c("product_id") == c("_pk"), "left").drop("_pk")


def review_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean rating over reviews (not over product means) per product category."""
    dim = products.select(c("product_key").alias("_pk"), "product_category_name")
    joined = reviews.join(dim, c("product_id") == c("_pk"), "left")
    return joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("review_count"), F.count_distinct("product_id").alias("product_count"),
        F.avg(c("rating").cast("double")).alias("avg_rating"))


def lowest_rated_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the lowest mean rating."""
    per = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"),
                                            F.avg(c("rating").cast("double")).alias("avg_rating"))
    order = [c("avg_rating").asc(), c("review_count").desc(), c("product_id").asc()]
    top = per.orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    dim = products.select(c("product_key").alias("_pk"), "product_name", "product_category_name")
    return top.join(dim, c("product_id") == c("_pk"), "left").select(
        "position", "product_id", "product_name", "product_category_name", "review_count", "avg_rating")


# ---------------------------------------------------------------- history analytics

def product_price_changes(history: DataFrame) -> DataFrame:
    """List-price changes between back-to-back versions of each product."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    v = history.select("product_id", "valid_from", "list_price",
                       F.lag("list_price").over(w).alias("old_price"),
                       F.lag("valid_to").over(w).alias("_prev_to"),
                       F.lag("valid_from").over(w).alias("_prev_from"))
    changed = v.where(c("_prev_from").isNotNull() & (c("valid_from") == c("_prev_to"))
                      & ~c("list_price").eqNullSafe(c("old_price")))
    return changed.select("product_id", c("valid_from").alias("changed_at"), "old_price",
                          c("list_price").alias("new_price"),
                          _ratio(c("list_price") - c("old_price"), c("old_price")).alias("pct_change"))


def product_as_of(history: DataFrame, at="2025-03-15 00:00:00") -> DataFrame:
    """Product attributes valid at time ``at``."""
    return rows_as_of(history, at).select("product_id", "product_name", "list_price", "product_category_name",
                                          "product_subcategory_name", "valid_from", "valid_to")


def snapshot_change_log(products: DataFrame, key: str = "product_id", at: str = "export_date",
                        untracked: Sequence[str] = ("modified_date",)) -> DataFrame:
    """Inserted, deleted, updated and touched keys between consecutive snapshots."""
    snaps = products.repartition(key).dropDuplicates()
    values = [x for x in snaps.columns if x not in (key, at)]
    tracked = [x for x in values if x not in untracked]
    dates, position, _ = snapshot_positions(snaps, at)
    date_at = F.create_map(*[x for i, d in enumerate(dates) for x in (F.lit(i + 1), F.lit(d))]) if dates \
        else F.create_map()
    rows = snaps.withColumn("_idx", position[c(at)])
    cur = rows.select(key, "_idx", *[c(v).alias(f"_n_{v}") for v in values])
    prev = rows.select(key, (c("_idx") + 1).alias("_idx"), *[c(v).alias(f"_o_{v}") for v in values],
                       F.lit(True).alias("_was"))
    both = cur.withColumn("_is", F.lit(True)).join(prev, [key, "_idx"], "full_outer")
    both = both.withColumn("_date", date_at[c("_idx")]).where((c("_idx") > 1) & c("_date").isNotNull())
    diff = F.lit(False)
    for t in tracked:
        diff = diff | ~c(f"_n_{t}").eqNullSafe(c(f"_o_{t}"))
    touch = F.lit(False)
    for u in untracked:
        touch = touch | ~c(f"_n_{u}").eqNullSafe(c(f"_o_{u}"))
    kind = (F.when(c("_was").isNull(), F.lit("inserted")).when(c("_is").isNull(), F.lit("deleted"))
            .when(diff, F.lit("updated")).when(touch, F.lit("touched")))
    return both.select(key, c("_date").alias("export_date"), kind.alias("change_type")).where(
        c("change_type").isNotNull())


def sales_at_historical_attributes(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly net per product category as the catalog stood on each order date."""
    per = fact.groupBy("product_key", "order_date_key", "sales_order_id").agg(F.sum("net_sales_amount").alias("net"))
    per = per.withColumn("_day", key_date("order_date_key").cast("timestamp"))
    first = F.min("valid_from").over(Window.partitionBy("product_id"))
    versions = history.select("product_id", "valid_from", "valid_to", "product_category_name").withColumn(
        "_first", c("valid_from") == first)
    cond = ((c("product_key") == c("product_id"))
            & (c("_first") | (c("valid_from") <= c("_day")))
            & (c("valid_to").isNull() | (c("_day") < c("valid_to"))))
    joined = per.join(versions, cond, "left")
    return joined.groupBy(order_month().alias("month_start_date"), "product_category_name").agg(
        F.sum("net").cast(DEC).alias("net_revenue"), F.count_distinct("sales_order_id").alias("order_count"))


# ---------------------------------------------------------------- RFM

SEGMENTS = ("Champion", "Loyal", "At-Risk", "Lost")
RFM_PROBS = (0.2, 0.4, 0.6, 0.8)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def rfm_measures(fact: DataFrame, as_of_dates: Sequence) -> DataFrame:
    """Recency, frequency and monetary per ``(as_of, customer)`` from orders before ``as_of``."""
    dates = [_as_date(d) for d in as_of_dates]
    day, before = c("_day"), lambda value, d: F.when(c("_day") < F.lit(d), value)
    # A column per date instead of a copy of every order per date.
    per_order = fact.where(c("customer_key").isNotNull()).withColumn("_day", key_date("order_date_key")).groupBy(
        "customer_key", "sales_order_id").agg(F.min(day).alias("_day"), *[x for i, d in enumerate(dates) for x in (
            F.max(before(day, d)).alias(f"_last{i}"), F.sum(before(c("net_sales_amount"), d)).alias(f"_net{i}"))])
    per_customer = per_order.groupBy("customer_key").agg(*[F.struct(
        F.lit(d).alias("as_of"), F.datediff(F.lit(d), F.max(f"_last{i}")).alias("recency_days"),
        F.count_if(day < F.lit(d)).alias("frequency"), F.sum(f"_net{i}").cast(DEC).alias("monetary")).alias(f"_at{i}")
        for i, d in enumerate(dates)])
    measures = per_customer.select("customer_key", F.inline(F.array(*[f"_at{i}" for i in range(len(dates))])))
    return measures.where(c("frequency") > 0).select("as_of", "customer_key", "recency_days", "frequency", "monetary")


def rfm_scores(measures: DataFrame, exact: bool = True) -> DataFrame:
    """Scores 1..5 from each ``as_of``'s own 20/40/60/80th percentile cut points, and segments."""
    measures = materialise(measures)
    # Days and order counts take few values; nearly every customer has an amount of their own.
    amounts = (distributed_cut_points(measures, ["as_of"], "monetary", RFM_PROBS, "_mc") if exact
               else cut_points(measures, ["as_of"], "monetary", RFM_PROBS, exact, "_mc"))
    cuts = (cut_points(measures, ["as_of"], "recency_days", RFM_PROBS, exact, "_rc")
            .join(cut_points(measures, ["as_of"], "frequency", RFM_PROBS, exact, "_fc"), "as_of", "full_outer")
            .join(amounts, "as_of", "full_outer"))
    # Cuts have one row per date; dealing the customers by date would put all of them into a few tasks.
    scored = measures.join(F.broadcast(cuts), "as_of", "left").select(
        "as_of", "customer_key", "recency_days", "frequency", "monetary",
        (1 + count_above(c("_rc"), c("recency_days"))).cast("int").alias("r_score"),
        (1 + count_below(c("_fc"), c("frequency"))).cast("int").alias("f_score"),
        F.when(c("monetary").isNull(), F.lit(1)).otherwise(
            1 + count_below(c("_mc"), c("monetary"))).cast("int").alias("m_score"))
    seg = (F.when((c("r_score") >= 4) & (c("f_score") >= 4) & (c("m_score") >= 4), F.lit("Champion"))
           .when(c("r_score") >= 3, F.lit("Loyal"))
           .when((c("f_score") >= 3) | (c("m_score") >= 3), F.lit("At-Risk"))
           .otherwise(F.lit("Lost")))
    return scored.withColumn("segment", seg)


RFM_COLUMNS = ("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment")


def customer_rfm(fact: DataFrame, as_of="2025-07-01", exact: bool = True) -> DataFrame:
    """RFM scores and segments per customer as of ``as_of``."""
    return rfm_scores(rfm_measures(fact, [as_of]), exact).select(*RFM_COLUMNS)


def rfm_segment_share(rfm: DataFrame) -> DataFrame:
    """Customers per segment and their share of all customers."""
    per = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return per.withColumn("share", (c("customer_count") / total).cast("double"))


def month_starts(first, last) -> list[dt.date]:
    d, end, out = _as_date(first), _as_date(last), []
    while d <= end:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def customer_segment_transitions(fact: DataFrame, first="2025-02-01", last="2025-07-01") -> DataFrame:
    """Customers moving between segments from one month start to the next."""
    dates = month_starts(first, last)
    scored = materialise(rfm_scores(rfm_measures(fact, dates)).select("as_of", "customer_key", "segment"))
    nxt = {a: b for a, b in zip(dates, dates[1:])}
    mapping = F.create_map(*[x for a, b in nxt.items() for x in (F.lit(a), F.lit(b))])
    before = scored.where(c("as_of") < F.lit(dates[-1])).select(
        mapping[c("as_of")].alias("period_end"), "customer_key", c("segment").alias("from_segment"))
    after = scored.where(c("as_of") > F.lit(dates[0])).select(
        c("as_of").alias("period_end"), "customer_key", c("segment").alias("to_segment"))
    pairs = after.join(before, ["period_end", "customer_key"], "left")
    return pairs.groupBy("period_end", F.coalesce(c("from_segment"), F.lit("New")).alias("from_segment"),
                         "to_segment").agg(F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------- trending

def interactions(lines: DataFrame, orders: DataFrame, reviews: DataFrame, cart: DataFrame) -> DataFrame:
    """Product interactions with their time: lines of known orders, reviews and cart items."""
    sales = lines.join(orders.select("sales_order_id", "order_date"), "sales_order_id").select("product_id", c("order_date").alias("t"))
    rev = reviews.select("product_id", c("review_date").alias("t"))
    carts = cart.select(c("product_id").cast("bigint").alias("product_id"),
                        parse_timestamp("date_created").alias("t"))
    return sales.unionByName(rev).unionByName(carts).where(c("product_id").isNotNull() & c("t").isNotNull())


def trending_products(lines: DataFrame, orders: DataFrame, reviews: DataFrame, cart: DataFrame, products: DataFrame,
                      as_of="2025-07-01 00:00:00", window_days: Sequence[int] = (7, 30)) -> DataFrame:
    """Products ranked by interactions in each look-back window ``(as_of - days, as_of]``, to the second.

    The dense rank is computed over the distinct interaction totals of each
    window (a handful of values), then joined back, so no task ranks every
    product.
    """
    t_as_of = F.lit(as_of).cast("timestamp")
    rows = interactions(lines, orders, reviews, cart).where(
        (c("t") <= t_as_of) & (c("t") > t_as_of - F.expr(f"INTERVAL {max(window_days)} DAYS")))
    days = F.explode(F.array(*[F.lit(int(d)) for d in window_days]))
    windowed = rows.withColumn("window_days", days).where(
        c("t") > t_as_of - F.make_dt_interval(c("window_days")))
    totals = materialise(windowed.groupBy("product_id", "window_days").agg(
        F.count(F.lit(1)).alias("total_interactions")))
    levels = totals.select("window_days", "total_interactions").distinct()
    levels = levels.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("window_days").orderBy(c("total_interactions").desc())))
    ranked = totals.join(levels, ["window_days", "total_interactions"])
    dim = products.select(c("product_key").alias("_pk"), "product_name", c("product_category_name").alias("category"))
    return ranked.join(dim, c("product_id") == c("_pk"), "left").select(
        "product_id", "product_name", "category", "total_interactions", c("rank").cast("int").alias("rank"),
        c("window_days").cast("int").alias("window_days"), t_as_of.alias("computed_at"))


def trending_comparison(trending: DataFrame) -> DataFrame:
    """Seven-day and thirty-day trending side by side."""
    trending = materialise(trending)
    w7 = trending.where(c("window_days") == 7).select(
        "product_id", c("product_name").alias("_n7"), c("total_interactions").alias("interactions_7d"),
        c("rank").alias("rank_7d"))
    w30 = trending.where(c("window_days") == 30).select(
        "product_id", c("product_name").alias("_n30"), c("total_interactions").alias("interactions_30d"),
        c("rank").alias("rank_30d"))
    both = w7.join(w30, "product_id", "full_outer")
    return both.select("product_id", F.coalesce("_n7", "_n30").alias("product_name"), "interactions_7d",
                       "rank_7d", "interactions_30d", "rank_30d")


def customer_geography(customers: DataFrame, persons: DataFrame, territories: DataFrame, addresses: DataFrame,
                       states: DataFrame) -> DataFrame:
    """Current customers with their person, address, state and territory.

    Persons and addresses are those of their latest export.  Of several addresses
    of a customer the one modified last counts, then the one with the largest id.
    """
    dated = addresses.withColumn("_export", export_date(c("export_file")))
    current = dated.join(dated.agg(F.max("_export").alias("_export")), "_export")
    a = top_k_per_group(current, ["customer_id"], [parse_timestamp(c("modified_date")).desc_nulls_last(), c("address_id").desc_nulls_last()], 1)
    city = F.trim("city")
    a = a.select(c("customer_id").alias("_cid"), "address_id", "address_line", F.when(city == F.upper(city), F.initcap(city)).otherwise(city).alias("city"),
                 F.nullif(F.trim("postal_code"), F.lit("")).alias("postal_code"), parse_int(c("state_province_id")).alias("_state"))
    s = states.select(parse_int(c("state_province_id")).alias("_sid"), F.trim("state_province_code").alias("state_code"),
                      c("name").alias("state_name")).dropDuplicates(["_sid"])
    latest = persons.agg(F.max("export_date").alias("export_date"))
    p = persons.join(latest, "export_date").select(
        c("business_entity_id").alias("_pid"), "person_type", "email_promotion")
    p = p.dropDuplicates(["_pid"])
    t = territories.select(c("territory_key").alias("_tk"), "territory_name", "country_region_code",
                           "territory_group").dropDuplicates(["_tk"])
    joined = (customers.join(p, c("person_id") == c("_pid"), "left")
              .join(a, c("customer_id") == c("_cid"), "left").join(s, c("_state") == c("_sid"), "left")
              .join(t, c("territory_id") == c("_tk"), "left"))
    return joined.select("customer_id", "customer_type", "customer_name", "person_id", "person_name", "person_type",
                         "store_id", "store_name", "address_id", "address_line", "city", "postal_code", "state_code",
                         "state_name", "territory_id", "territory_name", "country_region_code", "territory_group")
