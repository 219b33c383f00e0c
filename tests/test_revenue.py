"""Revenue reports against counts worked out in plain Python."""

from itertools import product

from salesmart.plans import jobs, revenue


def test_cube_has_every_subtotal(spark):
    # Made-up sales: an unknown product, an unknown territory, no customer, a repeated territory row.
    fact = [(20240105, 1, 10, 1, 100, 2, 5), (20240105, 1, 11, 1, 100, 1, 7), (20250101, 2, 10, 2, 100, 1, 3),
            (20250301, 3, 99, 9, None, None, None), (20250301, 4, 10, 1, 101, 4, 20)]
    columns = "order_date_key int, sales_order_id bigint, product_key bigint, territory_key bigint, customer_key bigint, order_qty int, net_sales_amount int"
    products = {10: "Bikes", 11: "Clothing"}
    territories = {1: "Europe", 2: "Pacific"}
    got = revenue.sales_cube(
        spark.createDataFrame(fact, columns),
        spark.createDataFrame(list(products.items()), "product_key bigint, product_category_name string"),
        spark.createDataFrame([*territories.items(), (1, "Europe")], "territory_key bigint, territory_group string"))
    # Orders are not copied for each of the eight groupings.
    copied = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("sales_order_id" in line for line in copied)
    got = got.collect()
    want = set()
    for over in product([False, True], repeat=3):
        groups = {}
        for row in fact:
            dims = (row[0] // 10000, products.get(row[2]), territories.get(row[3]))
            groups.setdefault(tuple(None if o else d for o, d in zip(over, dims)), []).append(row)
        for dims, rows in groups.items():
            qty, net = ([r[i] for r in rows if r[i] is not None] for i in (5, 6))
            want.add((*dims, *over, len({r[1] for r in rows}), len({r[4] for r in rows} - {None}),
                      sum(qty) if qty else None, sum(net) if net else None))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_bridge_adds_up_to_the_fact(spark, small):
    rows = {r["entry"]: r for r in jobs.revenue_bridge(spark, small).collect()}
    fact = jobs.fact_order_lines(spark, small).selectExpr("count(*) n", "sum(net_sales_amount) net").first()
    steps = ("exported", "rejected_lines", "missing_headers", "rejected_headers", "repeated_headers")
    for column, total in (("line_count", fact["n"]), ("net_revenue", fact["net"])):
        assert sum(rows[s][column] for s in steps) == rows["reported"][column] == total
    assert rows["exported"]["line_count"] == spark.read.parquet(f"{small}/sales_order_detail.parquet").count()


def test_reasons_count_an_order_once(spark):
    # Made-up orders: 1 was sent twice, 2 is not online, 3 names an unknown reason and a blank one.
    orders = spark.createDataFrame([(1, True), (1, True), (2, False), (3, True)], "sales_order_id bigint, online_order_flag boolean")
    lines = spark.createDataFrame([(1, 10), (1, 20), (2, 5), (3, 8)], "sales_order_id bigint, line_total int")
    named = spark.createDataFrame([(1, "1"), (1, "01"), (1, "2"), (2, "1"), (3, "77"), (3, ""), (3, None), (9, "1")],
                                  "sales_order_id bigint, sales_reason_id string")
    reasons = spark.createDataFrame([("1", "Price", "Other"), ("2", "Review", "Other")], "sales_reason_id string, name string, reason_type string")
    got = [tuple(r) for r in revenue.purchase_reasons(orders, lines, named, reasons).collect()]
    assert got == [(1, "Price", "Other", 1, 30, 15), (2, "Review", "Other", 1, 30, 15), (77, None, None, 1, 8, 8)]
