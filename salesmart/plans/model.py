"""Star schema: snapshots, type 2 histories, dimensions and the order-line fact.

Surrogate keys are the natural ids under a new name, as the marts expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import composite_key, discount_amount, gross_amount
from ..functions.calendar import calendar_attributes, date_key
from ..functions.labels import PRODUCT_CLASS_NAMES, PRODUCT_LINE_NAMES, STYLE_NAMES, decode, full_name
from ..functions.parsing import export_date
from ..operators.history import history_from_snapshots
from ..operators.ranking import top_k_per_group
from ..operators.shaping import enforce_schema

c = F.col

SNAPSHOT_COLUMNS = (
    "customer_id", "customer_type", "account_number", "person_id", "store_id", "territory_id",
    "customer_name", "person_name", "store_name",
)


def person_display_name(prefix: str = "") -> F.Column:
    return full_name(c(f"{prefix}title"), c(f"{prefix}first_name"), c(f"{prefix}middle_name"),
                     c(f"{prefix}last_name"), c(f"{prefix}suffix"))


def customer_snapshot(customers: DataFrame, persons: DataFrame, stores: DataFrame) -> DataFrame:
    """Each cleaned customer of each export with its person and store of that export.

    A store id makes the customer a ``Store`` whose name is the store's (NULL
    when the store is missing, with no fallback); otherwise it is an
    ``Individual`` named after its person (``''`` when the person is missing).
    """
    p = persons.select(c("business_entity_id").alias("_pid"), c("export_date").alias("_pdate"),
                       person_display_name().alias("_person_name"))
    s = stores.select(c("store_id").alias("_sid"), c("export_date").alias("_sdate"),
                      c("store_name").alias("_store_name"))
    joined = (customers
              .join(p, (customers["person_id"] == p["_pid"]) & (customers["export_date"] == p["_pdate"]), "left")
              .join(s, (c("store_id") == s["_sid"]) & (c("export_date") == s["_sdate"]), "left"))
    is_store = c("store_id").isNotNull()
    person_name = F.coalesce(c("_person_name"), F.lit(""))
    return joined.select(
        c("export_date"),
        c("customer_id"),
        F.when(is_store, F.lit("Store")).otherwise(F.lit("Individual")).alias("customer_type"),
        c("account_number"),
        c("person_id"),
        c("store_id"),
        c("territory_id"),
        F.when(is_store, c("_store_name")).otherwise(person_name).alias("customer_name"),
        person_name.alias("person_name"),
        c("_store_name").alias("store_name"),
    )


def customer_history(snapshots: DataFrame) -> DataFrame:
    """Type 2 customer history over every export date; all columns tracked."""
    return history_from_snapshots(snapshots.select("export_date", *SNAPSHOT_COLUMNS),
                                  keys=["customer_id"], at="export_date")


def product_history(products: DataFrame) -> DataFrame:
    """Type 2 product history over every cleaned column; a change of ``modified_date`` alone opens no version."""
    return history_from_snapshots(products, keys=["product_id"], at="export_date", untracked=["modified_date"])


def dim_customer(current: DataFrame) -> DataFrame:
    """The customers of the latest export, given as that snapshot or as the open rows of their history."""
    return current.select(c("customer_id").alias("customer_key"), *SNAPSHOT_COLUMNS)


def dim_product(current: DataFrame) -> DataFrame:
    """The products of the latest export with decoded line, class and style labels.

    ``current`` is that snapshot, or the open rows of the product history.

    Codes are compared exactly: a padded ``'R '`` or a lower-case ``'r'`` decodes
    to NULL.
    """
    return current.select(
        c("product_id").alias("product_key"), "product_id", "product_name", "product_number",
        "product_category_id", "product_category_name", "product_subcategory_id",
        "product_subcategory_name", "make_flag", "finished_goods_flag", "color", "size", "weight",
        "standard_cost", "list_price", "days_to_manufacture",
        "product_line", decode(c("product_line"), PRODUCT_LINE_NAMES).alias("product_line_name"),
        "product_class", decode(c("product_class"), PRODUCT_CLASS_NAMES).alias("product_class_name"),
        "style", decode(c("style"), STYLE_NAMES).alias("style_name"),
        "sell_start_date", "sell_end_date", "discontinued_date",
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per UTC calendar date seen as an order, due or ship date.

    The three date columns are stacked into one and reduced to distinct dates
    before any calendar work, so the output grows with the calendar, not with
    the orders.
    """
    days = (orders.select(F.explode(F.array(F.to_date("order_date"), F.to_date("due_date"),
                                             F.to_date("ship_date"))).alias("d"))
            .where(c("d").isNotNull()).distinct())
    return days.select(*calendar_attributes(c("d")))


def dim_territory(territories: DataFrame) -> DataFrame:
    """Cleaned territories keyed by id; repeated rows stay repeated."""
    return territories.select(
        c("territory_id").alias("territory_key"), "territory_id", "territory_name",
        "country_region_code", "territory_group", "sales_ytd", "sales_last_year", "cost_ytd",
        "cost_last_year")


def dim_salesperson(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Every salesperson id on a cleaned order, named from the latest person export.

    An id unknown to that export keeps its key with NULL attributes and an
    empty name.  Of several person rows with one id, one is taken, so that the key
    stays unique.
    """
    ids = orders.select(c("sales_person_id").alias("salesperson_key")).where(
        c("salesperson_key").isNotNull()).distinct()
    latest = persons.agg(F.max("export_date").alias("export_date"))
    current = persons.join(latest, on="export_date", how="inner").select(
        c("business_entity_id").alias("_pid"), person_display_name().alias("_name"),
        "person_type", "email_promotion")
    order = [c(x).desc_nulls_last() for x in ("_name", "person_type", "email_promotion")]
    current = top_k_per_group(current, ["_pid"], order, 1).drop("position")
    joined = ids.join(current, ids["salesperson_key"] == current["_pid"], "left")
    return joined.select(
        "salesperson_key",
        c("_pid").alias("sales_person_id"),
        F.coalesce(c("_name"), F.lit("")).alias("salesperson_name"),
        "person_type",
        "email_promotion",
    )


FACT_DDL = (
    "sales_order_line_key string, sales_order_id bigint, sales_order_detail_id bigint, "
    "sales_order_number string, purchase_order_number string, order_date_key int, due_date_key int, "
    "ship_date_key int, customer_key bigint, product_key bigint, territory_key bigint, salesperson_key bigint, "
    "special_offer_id bigint, order_status int, online_order_flag boolean, order_qty int, "
    "unit_price decimal(19,4), unit_price_discount decimal(19,4), gross_sales_amount decimal(19,4), "
    "discount_amount decimal(19,4), net_sales_amount decimal(19,4)"
)

FACT_COLUMNS = (
    "sales_order_line_key", "sales_order_id", "sales_order_detail_id", "sales_order_number",
    "purchase_order_number", "order_date_key", "due_date_key", "ship_date_key", "customer_key",
    "product_key", "territory_key", "salesperson_key", "special_offer_id", "order_status",
    "online_order_flag", "order_qty", "unit_price", "unit_price_discount", "gross_sales_amount",
    "discount_amount", "net_sales_amount",
)


def fact_order_lines(lines: DataFrame, orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned lines matched to cleaned headers: one row per matching pair.

    Unmatched rows vanish and repeated headers or lines multiply pairs.  Net is
    the exported line total, never gross minus discount.  ``extra`` may ask for
    ``order_date`` (UTC date) or ``line_export_date`` (needs ``export_file`` on
    the lines).
    """
    h = orders.select(
        "sales_order_id", "sales_order_number", "purchase_order_number", "order_date", "due_date",
        "ship_date", "customer_id", "territory_id", "sales_person_id", "status", "online_order_flag")
    joined = lines.join(h, on="sales_order_id", how="inner")
    gross = gross_amount(c("order_qty"), c("unit_price"))
    cols = [
        composite_key(c("sales_order_id"), c("sales_order_detail_id")).alias("sales_order_line_key"),
        c("sales_order_id"),
        c("sales_order_detail_id"),
        c("sales_order_number"),
        c("purchase_order_number"),
        date_key(c("order_date")).alias("order_date_key"),
        date_key(c("due_date")).alias("due_date_key"),
        date_key(c("ship_date")).alias("ship_date_key"),
        c("customer_id").alias("customer_key"),
        c("product_id").alias("product_key"),
        c("territory_id").alias("territory_key"),
        c("sales_person_id").alias("salesperson_key"),
        c("special_offer_id"),
        c("status").alias("order_status"),
        c("online_order_flag"),
        c("order_qty"),
        c("unit_price"),
        c("unit_price_discount"),
        gross.alias("gross_sales_amount"),
        discount_amount(gross, c("unit_price_discount")).alias("discount_amount"),
        c("line_total").alias("net_sales_amount"),
    ]
    ddl = FACT_DDL
    if "order_date" in extra:
        cols.append(F.to_date("order_date").alias("order_date"))
        ddl += ", order_date date"
    if "line_export_date" in extra:
        cols.append(export_date(c("export_file")).alias("line_export_date"))
        ddl += ", line_export_date date"
    return enforce_schema(joined.select(*cols), ddl)


def order_month(key_col: str = "order_date_key") -> F.Column:
    """First day of the month of a ``yyyyMMdd`` key."""
    k = c(key_col)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1))


def key_date(key_col: str = "order_date_key") -> F.Column:
    """The calendar date of a ``yyyyMMdd`` key."""
    k = c(key_col)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))
