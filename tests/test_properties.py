"""Laws the jobs must keep on the sample data, checked against brute force where useful."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.plans import analytics, clean, jobs
from salesmart.streaming import events as ev


@pytest.fixture(scope="module")
def model(spark, small):
    return jobs.SalesModel(spark, small)


def test_kept_plus_rejected_is_input(model):
    raw_o, raw_l = model.raw("sales_order_header"), model.raw("sales_order_detail")
    rejected = clean.quarantine_rows(raw_o, raw_l)
    assert model.orders.count() + rejected.where("entity = 'order'").count() == raw_o.count()
    assert model.lines.count() + rejected.where("entity = 'line'").count() == raw_l.count()


def test_marts_reconcile_with_fact(spark, small, model):
    total = model.fact.agg(F.sum("net_sales_amount")).collect()[0][0]
    for name, col in [("monthly_revenue", "net_revenue"), ("product_popularity", "net_sales_amount")]:
        assert getattr(jobs, name)(spark, small).agg(F.sum(col)).collect()[0][0] == total, name
    # A territory exported twice counts its fact rows once per copy.
    copies = model.dim_territory.groupBy("territory_key").count()
    weighted = (model.fact.join(copies, model.fact.territory_key == copies.territory_key, "left")
                .agg(F.sum(F.col("net_sales_amount") * F.coalesce(F.col("count"), F.lit(1)))).collect()[0][0])
    got = jobs.monthly_territory_sales(spark, small).agg(F.sum("net_revenue")).collect()[0][0]
    assert got == weighted


def test_history_laws_on_exports(model):
    hist = model.customer_history
    last = model.snapshots.agg(F.max("export_date")).collect()[0][0]
    cols = [c for c in hist.columns if c not in ("valid_from", "valid_to")]
    open_rows = hist.where(F.col("valid_to").isNull()).select(*cols)
    last_snap = model.snapshots.where(F.col("export_date") == last).select(*cols).distinct()
    assert open_rows.exceptAll(last_snap).count() == 0 and last_snap.exceptAll(open_rows).count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0


def test_point_in_time_matches_brute_force(model):
    got = {r["event_id"]: r["feature_window_end"] for r in ev.point_in_time_features(model.events).collect()}
    counted = ev.counted(ev.first_arrivals(model.events))
    feats = ev.feature_windows(counted)
    buys = counted.where("interaction_type = 'purchase'").select("event_id", "customer_id", "event_timestamp")
    brute = (buys.join(feats, (buys.customer_id == feats.customer_id) & (feats.window_end <= buys.event_timestamp), "left")
             .groupBy("event_id").agg(F.max("window_end").alias("end")))
    want = {r["event_id"]: r["end"] for r in brute.collect()}
    assert got == want


def test_rfm_matches_numpy(model):
    rfm = analytics.customer_rfm(model.fact, "2025-07-01").toPandas()
    for col, score, above in [("recency_days", "r_score", True), ("frequency", "f_score", False)]:
        cuts = np.percentile(rfm[col].astype(float), [20, 40, 60, 80])
        expected = [1 + sum((c > v) if above else (c < v) for c in cuts) for v in rfm[col].astype(float)]
        assert list(rfm[score]) == expected
    assert set(rfm["segment"]) <= {"Champion", "Loyal", "At-Risk", "Lost"}


def test_rfm_of_several_dates_copies_no_orders(spark):
    # Made-up sales: order 2 was sent with two dates, order 3 has no amount and no customer 8 before June.
    fact = spark.createDataFrame([(7, 1, 20250110, 5), (7, 2, 20250220, 1), (7, 2, 20250520, 2), (8, 3, 20250520, None), (None, 4, 20250101, 1)],
                                 "customer_key long, sales_order_id long, order_date_key int, net_sales_amount int")
    measures = analytics.rfm_measures(fact, ["2025-02-01", "2025-03-01", "2025-06-01"])
    plan = measures._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("HashAggregate")  # the last step comes first
    got = {(str(r.as_of), r.customer_key, r.recency_days, r.frequency, r.monetary) for r in measures.collect()}
    assert got == {("2025-02-01", 7, 22, 1, 5), ("2025-03-01", 7, 9, 2, 6), ("2025-06-01", 7, 12, 2, 8), ("2025-06-01", 8, 12, 1, None)}


def test_approximations_within_bounds(model):
    approx = {r[0]: r[1] for r in analytics.approx_monthly_active_customers(model.fact).collect()}
    exact = {r[0]: r[1] for r in model.fact.where("customer_key IS NOT NULL").groupBy(
        F.trunc(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "month")).agg(
        F.count_distinct("customer_key")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    values = model.fact.groupBy((F.col("order_date_key") / 10000).cast("int").alias("y"), "sales_order_id").agg(
        F.sum("net_sales_amount").alias("v")).where("v IS NOT NULL").toPandas()
    for r in analytics.order_value_percentiles(model.fact).collect():
        vals = np.sort(values[values.y == r["year_number"]].v.astype(float).to_numpy())
        n = len(vals)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            ranks = np.nonzero(np.isclose(vals, got))[0]
            assert len(ranks) and min(abs((i + 1) - q * n) for i in ranks) <= 0.01 * n + 1


def test_recommendations_shape(spark, small, model):
    recs = jobs.recommend_products(spark, small)
    per = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per.where("n > 10 OR n != d").count() == 0
    assert recs.join(model.dim_customer.select(F.col("customer_key").alias("customer_id")), "customer_id",
                     "left_anti").count() == 0


def test_ingest_is_safe_to_rerun(spark, small, tmp_path):
    from salesmart.plans import warehouse
    root = str(tmp_path / "wh")
    first = {r[0]: r[1] for r in warehouse.ingest_raw_exports(spark, small, root).collect()}
    again = {r[0]: r[1] for r in warehouse.ingest_raw_exports(spark, small, root).collect()}
    assert first == again
    assert first["sales_order_detail"] == spark.read.parquet(os.path.join(small, "sales_order_detail.parquet")).count()


def test_plans_stay_in_the_jvm_and_push_filters(spark, small):
    for name in ("monthly_revenue", "customer_value", "product_popularity", "point_in_time_features",
                 "customer_rfm", "trending_products"):
        plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
    plan = jobs.online_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_customer_geography_keeps_current_customers(spark, small, model):
    geo = jobs.customer_geography(spark, small)
    assert geo.count() == model.dim_customer.count()
    assert geo.select("customer_id").distinct().count() == geo.count()


def test_customer_geography_takes_the_latest_address(spark, small, model):
    first, second = (r.customer_id for r in model.dim_customer.orderBy("customer_id").limit(2).collect())
    # Invented addresses.
    rows = [(9, first, "Old Road", "1", "2024-05-01 00:00:00.000", "exports/2024-01-01/Address.csv"), (3, first, "New Road", "2", "2023-02-01 00:00:00.000", "exports/2025-01-01/Address.csv"),
            (4, first, "Other Road", "1", "2023-01-01 00:00:00.000", "exports/2025-01-01/Address.csv")]
    addresses = spark.createDataFrame(rows, "address_id long, customer_id long, address_line string, state_province_id string, modified_date string, export_file string").selectExpr("*", "'' as city", "'' as postal_code")
    states = spark.createDataFrame([("1", "AA ", "A"), ("2", "BB ", "B")], "state_province_id string, state_province_code string, name string")
    geo = analytics.customer_geography(model.dim_customer, model.persons, model.dim_territory, addresses, states)
    got = {r.customer_id: (r.address_line, r.state_code) for r in geo.where(geo["customer_id"].isin(first, second)).collect()}
    assert got == {first: ("New Road", "BB"), second: (None, None)}


def test_feature_store_catalog(spark, model, tmp_path):
    from salesmart.plans import feature_store as fs

    interaction = ev.interaction_features(model.events)
    rfm = analytics.customer_rfm(model.fact, "2025-07-01")
    root = str(tmp_path / "features")
    first = fs.feature_versions(spark, interaction, rfm, root, "v1", "2025-07-01 00:00:00", "2025-07-01")
    rows = first.collect()
    assert len(rows) == len(fs.INTERACTION_FEATURES.descriptions) + len(fs.RFM_FEATURES.descriptions)
    assert {r["feature_set"] for r in rows} == {"customer_interaction_windows", "customer_rfm"}
    assert all(r["row_count"] > 0 and r["owner"] for r in rows)
    again = fs.feature_versions(spark, interaction, rfm, root, "v1", "2025-07-01 00:00:00", "2025-07-01")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}
    assert fs.read_latest(spark, fs.RFM_FEATURES, root).count() == rfm.count()


def test_tenth_feature_version_follows_the_ninth(spark, tmp_path):
    from salesmart.plans import feature_store as fs

    for version in ("v9", "v10"):
        fs.publish(spark.range(int(version[1:])), fs.RFM_FEATURES, str(tmp_path), version)
    latest = fs.read_latest(spark, fs.RFM_FEATURES, str(tmp_path))
    assert latest.count() == 10 and {r["version"] for r in latest.collect()} == {"v10"}


def test_publish_analytics_replaces_the_same_as_of(spark, small, tmp_path):
    from salesmart.plans import warehouse

    root = str(tmp_path / "wh")
    warehouse.refresh_warehouse(spark, small, root)
    first = {r[0]: r[1] for r in warehouse.publish_analytics(spark, small, root).collect()}
    again = {r[0]: r[1] for r in warehouse.publish_analytics(spark, small, root).collect()}
    assert first == again
    assert first["trending_products"] == jobs.trending_products(spark, small).count()
    assert first["customer_rfm"] == jobs.customer_rfm(spark, small).count()
    rejected = {(r["entity"], r["rule"]): r["rejected"]
                for r in spark.read.parquet(os.path.join(root, "analytics", "rejected_counts")).collect()}
    quarantine = jobs.quarantine_rejected_rows(spark, small)
    assert rejected[("order", "order_date_not_null")] == quarantine.where(
        F.array_contains("failed_rules", "order_date_not_null") & (F.col("entity") == "order")).count()
