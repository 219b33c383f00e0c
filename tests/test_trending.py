"""Trending products: interactions count by their time of day."""

import datetime as dt

from salesmart.plans import analytics


def test_orders_count_by_time_of_day(spark):
    at = lambda *when: dt.datetime(2025, *when, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([(1, at(6, 24, 10)), (2, at(6, 24)), (3, at(7, 1)), (4, at(7, 1, 10)), (5, None)], "sales_order_id long, order_date timestamp")
    lines = spark.createDataFrame([(n, 70 + n) for n in range(1, 7)], "sales_order_id long, product_id long")
    reviews = spark.createDataFrame([], "product_id long, review_date timestamp")
    cart = spark.createDataFrame([], "product_id long, date_created string")
    products = spark.createDataFrame([(71, "Bell", "Parts")], "product_key long, product_name string, product_category_name string")
    rows = analytics.trending_products(lines, orders, reviews, cart, products).collect()
    found = {(r.window_days, r.product_id, r.product_name, r.total_interactions, r["rank"]) for r in rows}
    assert found == {(7, 71, "Bell", 1, 1), (7, 73, None, 1, 1), (30, 71, "Bell", 1, 1), (30, 72, None, 1, 1), (30, 73, None, 1, 1)}
