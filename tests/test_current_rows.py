"""Current dimensions, unique salespeople and the order in which exports may arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators.history import current_rows
from salesmart.plans import jobs, model
from salesmart.plans.warehouse import Warehouse


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_dimensions_equal_the_open_history_rows(spark, small):
    sales = jobs.SalesModel(spark, small)
    assert same_rows(sales.dim_customer, model.dim_customer(current_rows(sales.customer_history)))
    assert same_rows(sales.dim_product, model.dim_product(current_rows(sales.product_history)))


def test_a_late_export_is_refused(spark, tmp_path):
    day = lambda n: dt.date(2025, n, 1)
    snapshots = lambda *rows: spark.createDataFrame(rows, "export_date date, customer_id long, territory_id long")
    first, last, late = (day(1), 1, 1), (day(3), 1, 2), (day(2), 1, 3)
    warehouse = Warehouse(spark, str(tmp_path))
    history = warehouse.refresh_history("customer", snapshots(first, last), "customer_id")
    assert history.count() == 2
    assert same_rows(history, warehouse.refresh_history("customer", snapshots(first, last), "customer_id"))
    with pytest.raises(ValueError, match="2025-02-01"):
        warehouse.refresh_history("customer", snapshots(first, late, last), "customer_id")
    newer = warehouse.refresh_history("customer", snapshots(first, last, (day(4), 1, 2)), "customer_id")
    assert newer.where(F.col("valid_to").isNull()).count() == 1 and newer.count() == 2
