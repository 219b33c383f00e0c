"""A hand-made star: five headers, seven lines, two known products and customers."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import clean, model

HEADER_COLS = ("sales_order_id bigint, revision_number string, order_date string, due_date string, ship_date string, "
               "status string, online_order_flag string, sales_order_number string, purchase_order_number string, "
               "account_number string, customer_id bigint, sales_person_id bigint, territory_id bigint, "
               "bill_to_address_id bigint, ship_to_address_id bigint, ship_method_id bigint, credit_card_id bigint, "
               "credit_card_approval_code string, currency_rate_id bigint, sub_total string, tax_amt string, "
               "freight string, total_due string, comment string, modified_date string, export_file string")
LINE_COLS = ("sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, order_qty string, "
             "product_id bigint, special_offer_id bigint, unit_price string, unit_price_discount string, "
             "line_total string, modified_date string, export_file string")

ORDERS = [(1, "2024-01-31", 1, 1, None), (2, "2024-01-15", 2, 1, 7), (3, "2024-02-29", 1, 2, 7),
          (4, "2024-03-01", 2, 1, 8), (5, None, 1, 1, None)]
LINES = [(1, 1, 10, "2", "10.00", "0.00", "20.00"), (1, 2, 11, "1", "100.00", "0.10", "90.00"),
         (2, 3, 10, "3", "10.00", None, "29.00"), (3, 4, 98, "1", "5.00", "0.00", "5.00"),
         (3, 5, 99, "4", "11.00", "0.00", "44.00"), (5, 6, 10, "1", "10.00", "0.00", "10.00"),
         (2, 7, 10, None, "10.00", "0.00", "10.00")]


def _headers(spark, rows):
    full = [(o, "1", d, None, None, "5", "1", f"SO{o}", None, None, cu, sp, t, None, None, None, None, None, None,
             None, None, None, None, None, None, "exports/2024-03-02/SalesOrderHeader.csv")
            for o, d, cu, t, sp in rows]
    return spark.createDataFrame(full, HEADER_COLS)


def _lines(spark, rows):
    full = [(o, li, None, q, p, 1, up, r, tot, None, "exports/2024-03-02/SalesOrderDetail.csv")
            for o, li, p, q, up, r, tot in rows]
    return spark.createDataFrame(full, LINE_COLS)


@pytest.fixture(scope="module")
def star(spark):
    orders = clean.clean_orders(_headers(spark, ORDERS))
    lines = clean.clean_order_lines(_lines(spark, LINES))
    fact = model.fact_order_lines(lines, orders)
    products = spark.createDataFrame([(10, "Ten", "Cat", "Sub"), (11, "Eleven", "Cat", "Sub")],
                                     "product_key bigint, product_name string, product_category_name string, "
                                     "product_subcategory_name string")
    territories = spark.createDataFrame([(1, "One", "US", "NA"), (2, "Two", "US", "NA")],
                                        "territory_key bigint, territory_name string, country_region_code string, "
                                        "territory_group string")
    customers = spark.createDataFrame([(1, "Ann Lee", "Individual", None), (2, None, "Store", None)],
                                      "customer_key bigint, customer_name string, customer_type string, store_name string")
    persons = spark.createDataFrame([(7, "SP", 1, "", "Sam", "", "Lo", "", None, None, None)],
                                    "business_entity_id bigint, person_type string, email_promotion int, title string, "
                                    "first_name string, middle_name string, last_name string, suffix string, "
                                    "name_style boolean, demographics string, export_date date")
    salespersons = model.dim_salesperson(orders, persons)
    return dict(orders=orders, lines=lines, fact=fact, products=products, territories=territories,
                customers=customers, salespersons=salespersons)


def test_fact_rows(star):
    keys = sorted(r[0] for r in star["fact"].select("sales_order_line_key").collect())
    assert keys == ["1-1", "1-2", "2-3", "3-4", "3-5"]


def test_dims_see_orders_without_lines(star, spark):
    dates = {r[0] for r in model.dim_date(star["orders"]).select("date_key").collect()}
    assert 20240301 in dates
    sp = {r["salesperson_key"]: r for r in star["salespersons"].collect()}
    assert set(sp) == {7, 8} and sp[8]["salesperson_name"] == "" and sp[8]["sales_person_id"] is None


def test_repeated_header_multiplies_lines(star, spark):
    orders = clean.clean_orders(_headers(spark, ORDERS + [ORDERS[0]]))
    fact = model.fact_order_lines(clean.clean_order_lines(_lines(spark, LINES)), orders)
    assert fact.count() == 7
    keys = {r[0] for r in fact.groupBy("sales_order_line_key").count().where(F.col("count") > 1).collect()}
    assert keys == {"1-1", "1-2"}


def test_quarantine_partitions_input(spark):
    rejected = clean.quarantine_rows(_headers(spark, ORDERS), _lines(spark, LINES)).collect()
    assert {(r["entity"], r["record_id"], tuple(r["failed_rules"])) for r in rejected} == {
        ("order", 5, ("order_date_not_null",)), ("line", 7, ("quantity_not_null",))}
