"""Customer snapshot naming rules and the current product dimension."""

import datetime as dt
from decimal import Decimal

from salesmart.operators.history import current_rows
from salesmart.plans import analytics, model

D1 = dt.date(2025, 1, 1)


def test_customer_snapshot_names(spark):
    customers = spark.createDataFrame(
        [(1, 10, None, 1, "AW1", D1), (2, 11, 500, 1, "AW2 ", D1), (3, None, 501, 2, "AW3", D1), (4, 99, None, 2, "AW4", D1)],
        "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, account_number string, export_date date")
    persons = spark.createDataFrame(
        [(10, "", "Ann", "", "Lee", "", D1), (11, None, "Bo", None, "Ng", None, D1)],
        "business_entity_id bigint, title string, first_name string, middle_name string, last_name string, "
        "suffix string, export_date date")
    stores = spark.createDataFrame([(501, "Trail Shop", D1)], "store_id bigint, store_name string, export_date date")
    rows = {r["customer_id"]: r for r in model.customer_snapshot(customers, persons, stores).collect()}
    assert (rows[1]["customer_type"], rows[1]["customer_name"], rows[1]["person_name"]) == ("Individual", "Ann  Lee", "Ann  Lee")
    # A store id wins; its store is missing, so the name is NULL with no fallback to the person.
    assert (rows[2]["customer_type"], rows[2]["customer_name"], rows[2]["person_name"]) == ("Store", None, "Bo Ng")
    assert rows[2]["account_number"] == "AW2 "
    assert (rows[3]["customer_type"], rows[3]["customer_name"], rows[3]["person_name"]) == ("Store", "Trail Shop", "")
    assert (rows[4]["customer_type"], rows[4]["customer_name"]) == ("Individual", "")


def test_dim_product_labels_and_as_of(spark):
    cols = ("product_id bigint, product_name string, product_number string, make_flag boolean, "
            "finished_goods_flag boolean, color string, list_price decimal(19,4), standard_cost decimal(19,4), "
            "size string, weight decimal(19,4), days_to_manufacture int, product_line string, product_class string, "
            "style string, product_subcategory_id int, product_subcategory_name string, product_category_id int, "
            "product_category_name string, sell_start_date timestamp, sell_end_date timestamp, "
            "discontinued_date timestamp, modified_date timestamp, valid_from timestamp, valid_to timestamp")
    t = dt.datetime
    base = ["P", "N", True, True, None, Decimal("10"), Decimal("5"), None, None, 0]
    hist = spark.createDataFrame([
        (1, *base, "R", "H", "W", 1, "S", 1, "C", None, None, None, None, t(2025, 1, 1), t(2025, 3, 1)),
        (1, *base, "R ", "h", "U", 1, "S", 1, "C", None, None, None, None, t(2025, 3, 1), None),
        (2, *base, "M", "L", "M", 1, "S", 1, "C", None, None, None, None, t(2025, 1, 1), t(2025, 2, 1)),
    ], cols)
    dim = {r["product_key"]: r for r in model.dim_product(current_rows(hist)).collect()}
    assert set(dim) == {1}
    assert (dim[1]["product_line_name"], dim[1]["product_class_name"], dim[1]["style_name"]) == (None, None, "Universal")
    as_of = {r["product_id"]: r["valid_from"] for r in analytics.product_as_of(hist, "2025-01-15 00:00:00").collect()}
    assert as_of == {1: t(2025, 1, 1), 2: t(2025, 1, 1)}
    assert {r["product_id"] for r in analytics.product_as_of(hist, "2025-03-01 00:00:00").collect()} == {1}
