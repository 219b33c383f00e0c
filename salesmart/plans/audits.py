"""Audits of the star schema: watched rules, primary keys and references.

None of them drops rows; they report.  Each dataset is scanned once per
audit with all of its rules evaluated in one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import audit_rules, orphan_keys, primary_key_violations

c = F.col


def dimension_rules() -> dict[str, list]:
    return {
        "dim_customer": [("customer_key_not_null", c("customer_key").isNotNull())],
        "dim_date": [("date_key_not_null", c("date_key").isNotNull())],
        "dim_product": [("product_key_not_null", c("product_key").isNotNull())],
        "dim_territory": [("territory_key_not_null", c("territory_key").isNotNull())],
        "dim_salesperson": [("salesperson_key_not_null", c("salesperson_key").isNotNull())],
    }


def fact_rules() -> list:
    return [
        ("line_key_not_null", c("sales_order_line_key").isNotNull()),
        ("grain_not_null", c("sales_order_id").isNotNull() & c("sales_order_detail_id").isNotNull()),
        ("customer_key_not_null", c("customer_key").isNotNull()),
        ("product_key_not_null", c("product_key").isNotNull()),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_audit(dims: dict[str, DataFrame], fact: DataFrame | None) -> DataFrame:
    """Passed and failed row counts of every watched rule (the fact's too, when given)."""
    frames = [audit_rules(dims[name], rules, name) for name, rules in dimension_rules().items()]
    if fact is not None:
        frames.append(audit_rules(fact, fact_rules(), "fact_order_lines"))
    return _union(frames)


PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_territory": "territory_key",
    "dim_salesperson": "salesperson_key",
    "fact_order_lines": "sales_order_line_key",
}


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated primary keys of the dimensions and the fact."""
    return _union([primary_key_violations(tables[name], key, name) for name, key in PRIMARY_KEYS.items()])


# (reference name, fact column, dimension, dimension key)
FOREIGN_KEYS = (
    ("order_date_key", "order_date_key", "dim_date", "date_key"),
    ("due_date_key", "due_date_key", "dim_date", "date_key"),
    ("ship_date_key", "ship_date_key", "dim_date", "date_key"),
    ("customer_key", "customer_key", "dim_customer", "customer_key"),
    ("product_key", "product_key", "dim_product", "product_key"),
    ("territory_key", "territory_key", "dim_territory", "territory_key"),
    ("salesperson_key", "salesperson_key", "dim_salesperson", "salesperson_key"),
)


def foreign_key_audit(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Fact keys pointing at no dimension row; a NULL key is never an orphan."""
    return orphan_keys(fact, [(ref, col, dims[dim], key) for ref, col, dim, key in FOREIGN_KEYS])
