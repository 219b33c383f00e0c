"""Cleaned entities: typed, renamed and validated exports.

Each ``type_*`` function applies the typing rules of ``functions.parsing``; each
``clean_*`` function then keeps the rows passing that entity's named rules.
The rules are exported so the quarantine and the rule counts use the very
same predicates.  Cleaning is a per-row projection and filter: it never
shuffles, so it scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (export_date, parse_flag, parse_int, parse_long, parse_money,
                                 parse_timestamp)
from ..operators.quality import drop_invalid, rejected_counts, rejected_rows
from ..sources.records import read_person_records, read_store_records

c = F.col

def order_rules() -> list:
    return [
        ("order_id_not_null", c("sales_order_id").isNotNull()),
        ("customer_id_not_null", c("customer_id").isNotNull()),
        ("order_date_not_null", c("order_date").isNotNull()),
    ]

def line_rules() -> list:
    return [
        ("order_id_not_null", c("sales_order_id").isNotNull()),
        ("line_id_not_null", c("sales_order_detail_id").isNotNull()),
        ("quantity_not_null", c("order_qty").isNotNull()),
        ("product_id_not_null", c("product_id").isNotNull()),
        ("unit_price_not_null", c("unit_price").isNotNull()),
    ]

def customer_rules() -> list:
    return [
        ("customer_id_not_null", c("customer_id").isNotNull()),
        ("person_or_store_not_null", c("person_id").isNotNull() | c("store_id").isNotNull()),
    ]

def person_rules() -> list:
    return [
        ("id_not_null", c("business_entity_id").isNotNull()),
        ("name_not_null", c("first_name").isNotNull() | c("last_name").isNotNull()),
    ]

def store_rules() -> list:
    return [
        ("id_not_null", c("store_id").isNotNull()),
        ("name_not_null", c("store_name").isNotNull()),
    ]

def territory_rules() -> list:
    return [
        ("id_not_null", c("territory_id").isNotNull()),
        ("name_not_null", c("territory_name").isNotNull()),
    ]

def product_rules() -> list:
    return [
        ("id_not_null", c("product_id").isNotNull()),
        ("name_not_null", c("product_name").isNotNull()),
    ]

def review_rules() -> list:
    return [
        ("rating_in_range", c("rating").between(1, 5)),
    ]



def type_orders(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order headers typed; ``extra`` may ask for ``modified_date`` or ``export_file``."""
    typed = [
        c("sales_order_id").cast("bigint").alias("sales_order_id"),
        parse_int("revision_number").alias("revision_number"),
        parse_timestamp("order_date").alias("order_date"),
        parse_timestamp("due_date").alias("due_date"),
        parse_timestamp("ship_date").alias("ship_date"),
        parse_int("status").alias("status"),
        parse_flag("online_order_flag").alias("online_order_flag"),
        c("sales_order_number"),
        c("purchase_order_number"),
        c("account_number"),
        c("customer_id").cast("bigint").alias("customer_id"),
        c("sales_person_id").cast("bigint").alias("sales_person_id"),
        c("territory_id").cast("bigint").alias("territory_id"),
        c("bill_to_address_id").cast("bigint").alias("bill_to_address_id"),
        c("ship_to_address_id").cast("bigint").alias("ship_to_address_id"),
        c("ship_method_id").cast("bigint").alias("ship_method_id"),
        c("credit_card_id").cast("bigint").alias("credit_card_id"),
        c("credit_card_approval_code"),
        c("currency_rate_id").cast("bigint").alias("currency_rate_id"),
        parse_money("sub_total").alias("sub_total"),
        parse_money("tax_amt").alias("tax_amt"),
        parse_money("freight").alias("freight"),
        parse_money("total_due").alias("total_due"),
        c("comment"),
    ]
    if "modified_date" in extra:
        typed.append(parse_timestamp("modified_date").alias("modified_date"))
    if "export_file" in extra:
        typed.append(c("export_file"))
    return raw.select(*typed)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed order headers with an order id, a customer id and an order date.

    Repeated rows and repeated order ids are kept (no silent deduplication);
    ``analytics.latest_order_revision`` picks one revision when that is wanted.
    """
    return drop_invalid(type_orders(raw), order_rules())


def type_order_lines(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    typed = [
        c("sales_order_id").cast("bigint").alias("sales_order_id"),
        c("sales_order_detail_id").cast("bigint").alias("sales_order_detail_id"),
        c("carrier_tracking_number"),
        parse_int("order_qty").alias("order_qty"),
        c("product_id").cast("bigint").alias("product_id"),
        c("special_offer_id").cast("bigint").alias("special_offer_id"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("unit_price_discount").alias("unit_price_discount"),
        parse_money("line_total").alias("line_total"),
    ]
    if "export_file" in extra:
        typed.append(c("export_file"))
    return raw.select(*typed)


def clean_order_lines(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines with ids, quantity, product and unit price present.

    A NULL discount rate or line total keeps the row; lines are not checked
    against headers or products here.
    """
    return drop_invalid(type_order_lines(raw, extra), line_rules())


def quarantine_rows(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every rejected header and line with the sorted names of the rules it failed."""
    orders = rejected_rows(type_orders(raw_orders), order_rules()).select(
        F.lit("order").alias("entity"), c("sales_order_id").alias("record_id"), "failed_rules")
    lines = rejected_rows(type_order_lines(raw_lines), line_rules()).select(
        F.lit("line").alias("entity"), c("sales_order_detail_id").alias("record_id"), "failed_rules")
    return orders.unionByName(lines)


def rejected_counts_per_rule(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Rejected rows per entity and rule, counted in one pass over each table."""
    orders = rejected_counts(type_orders(raw_orders), order_rules()).withColumn("entity", F.lit("order"))
    lines = rejected_counts(type_order_lines(raw_lines), line_rules()).withColumn("entity", F.lit("line"))
    return orders.unionByName(lines).select("entity", "rule", "rejected")


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer per export with a person or a store; copies stay."""
    typed = raw.select(
        c("customer_id").cast("bigint").alias("customer_id"),
        c("person_id").cast("bigint").alias("person_id"),
        c("store_id").cast("bigint").alias("store_id"),
        c("territory_id").cast("bigint").alias("territory_id"),
        c("account_number"),
        export_date(c("export_file")).alias("export_date"),
    )
    return drop_invalid(typed, customer_rules())


def clean_persons(person_lines: DataFrame) -> DataFrame:
    """Persons split from raw records, typed, with an id and a first or last name.

    An empty name is not NULL, so it passes; names keep their exact text.
    """
    fields = read_person_records(person_lines)
    typed = fields.select(
        parse_long("business_entity_id").alias("business_entity_id"),
        c("person_type"),
        parse_flag("name_style").alias("name_style"),
        c("title"), c("first_name"), c("middle_name"), c("last_name"), c("suffix"),
        parse_int("email_promotion").alias("email_promotion"),
        c("demographics"),
        parse_timestamp("modified_date").alias("modified_date"),
        export_date(c("export_file")).alias("export_date"),
    )
    return drop_invalid(typed, person_rules())


def clean_stores(store_lines: DataFrame) -> DataFrame:
    fields = read_store_records(store_lines)
    typed = fields.select(
        parse_long("store_id").alias("store_id"),
        c("store_name"),
        parse_long("sales_person_id").alias("sales_person_id"),
        c("demographics"),
        parse_timestamp("modified_date").alias("modified_date"),
        export_date(c("export_file")).alias("export_date"),
    )
    return drop_invalid(typed, store_rules())


def clean_territories(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        parse_long("territory_id").alias("territory_id"),
        c("name").alias("territory_name"),
        c("country_region_code"),
        c("territory_group"),
        parse_money("sales_ytd").alias("sales_ytd"),
        parse_money("sales_last_year").alias("sales_last_year"),
        parse_money("cost_ytd").alias("cost_ytd"),
        parse_money("cost_last_year").alias("cost_last_year"),
        parse_timestamp("modified_date").alias("modified_date"),
    )
    return drop_invalid(typed, territory_rules())


def clean_products(raw: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened with subcategory and category names, one row per export.

    Lookup keys are compared as integers, so ``'05'`` matches ``'5'``; a NULL
    or unknown key leaves the names NULL.  The two lookup tables are small
    reference data, keyed uniquely, so the lookups never multiply rows and the
    adaptive planner broadcasts them.
    """
    sub = subcategories.select(
        parse_int("product_subcategory_id").alias("_sub_id"),
        c("name").alias("product_subcategory_name"),
        parse_int("product_category_id").alias("product_category_id"),
    )
    cat = categories.select(
        parse_int("product_category_id").alias("_cat_id"),
        c("name").alias("product_category_name"),
    )
    typed = raw.select(
        c("product_id").cast("bigint").alias("product_id"),
        c("name").alias("product_name"),
        c("product_number"),
        parse_flag("make_flag").alias("make_flag"),
        parse_flag("finished_goods_flag").alias("finished_goods_flag"),
        c("color"),
        parse_int("safety_stock_level").alias("safety_stock_level"),
        parse_int("reorder_point").alias("reorder_point"),
        parse_money("standard_cost").alias("standard_cost"),
        parse_money("list_price").alias("list_price"),
        c("size"),
        c("size_unit_measure_code"),
        c("weight_unit_measure_code"),
        parse_money("weight").alias("weight"),
        parse_int("days_to_manufacture").alias("days_to_manufacture"),
        c("product_line"),
        c("class").alias("product_class"),
        c("style"),
        parse_int("product_subcategory_id").alias("product_subcategory_id"),
        parse_timestamp("sell_start_date").alias("sell_start_date"),
        parse_timestamp("sell_end_date").alias("sell_end_date"),
        parse_timestamp("discontinued_date").alias("discontinued_date"),
        parse_timestamp("modified_date").alias("modified_date"),
        export_date(c("export_file")).alias("export_date"),
    )
    typed = drop_invalid(typed, product_rules())
    joined = (typed.join(sub, typed["product_subcategory_id"] == sub["_sub_id"], "left")
              .join(cat, F.col("product_category_id") == cat["_cat_id"], "left"))
    return joined.select(*PRODUCT_COLUMNS)


PRODUCT_COLUMNS = (
    "product_id", "product_name", "product_number", "make_flag", "finished_goods_flag", "color",
    "safety_stock_level", "reorder_point", "standard_cost", "list_price", "size",
    "size_unit_measure_code", "weight_unit_measure_code", "weight", "days_to_manufacture",
    "product_line", "product_class", "style", "product_subcategory_id", "product_subcategory_name",
    "product_category_id", "product_category_name", "sell_start_date", "sell_end_date",
    "discontinued_date", "modified_date", "export_date",
)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with a whole-number rating 1..5 and comment text ready for analysis.

    Tags are removed, white-space runs become one space, the ends are trimmed
    and the text is lower-cased.  Exact copies collapse to one row per review id.
    """
    rating_text = F.trim(c("rating"))
    rating = F.when(rating_text.rlike(r"^[0-9]+$"), rating_text.try_cast("int"))
    comment = F.lower(F.trim(F.regexp_replace(F.regexp_replace(c("comments"), r"<[^>]*>", ""),
                                              r"\s+", " ")))
    typed = raw.select(
        c("product_review_id").cast("bigint").alias("product_review_id"),
        c("product_id").cast("bigint").alias("product_id"),
        c("reviewer_name"),
        parse_timestamp("review_date").alias("review_date"),
        rating.alias("rating"),
        comment.alias("comment_text"),
    )
    kept = drop_invalid(typed, review_rules())
    # Rows sharing a review id are exact copies, so any one of them is the
    # review; keeping columns separate lets unused ones (the long comment
    # text) be pruned by jobs that only need ids and dates.
    return kept.dropDuplicates(["product_review_id"])
