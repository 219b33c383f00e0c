"""Revenue reports: subtotals for dashboards, the way from exported to reported revenue, and purchase reasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_int
from ..operators.materialise import materialise
from ..operators.quality import all_hold
from .clean import line_rules, order_rules, type_order_lines, type_orders

c = F.col
DEC = "decimal(29,4)"


def sales_cube(fact: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """Sales by order year, product category and territory group, with every subtotal and the grand total.

    ``all_years``, ``all_categories`` and ``all_groups`` tell a sum over a dimension from the
    group of its unknown values; both show NULL in the dimension's column.
    """
    category = products.groupBy("product_key").agg(F.min("product_category_name").alias("product_category_name"))
    group = territories.groupBy("territory_key").agg(F.min("territory_group").alias("territory_group"))
    dims = ["order_year", "product_category_name", "territory_group"]
    labelled = (fact.withColumn("order_year", (c("order_date_key") / 10000).cast("int"))
                .join(F.broadcast(category), "product_key", "left").join(F.broadcast(group), "territory_key", "left"))
    per_order = materialise(labelled.groupBy(*dims, "sales_order_id", "customer_key").agg(
        F.sum("order_qty").alias("qty"), F.sum("net_sales_amount").alias("net")))
    flags = ("all_years", "all_categories", "all_groups")
    sums = per_order.groupBy(*dims).agg(F.sum("qty").alias("qty"), F.sum("net").alias("net")).cube(*dims).agg(
        *[(F.grouping(d) == 1).alias(name) for d, name in zip(dims, flags)], F.sum("qty").alias("qty"), F.sum("net").alias("net"))
    parts = [sums, _distinct_per_group(per_order, "sales_order_id", dims, flags, "orders"),
             _distinct_per_group(per_order, "customer_key", dims, flags, "customers")]
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*dims, *flags).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customer_count"),
        F.sum("qty").alias("total_order_qty"), F.sum("net").cast(DEC).alias("net_revenue"))
    # Without any sales there is no group, so no grand total either.
    return cube.where(c("order_count") > 0)


def _distinct_per_group(rows: DataFrame, key: str, dims: Sequence[str], flags: Sequence[str], name: str) -> DataFrame:
    """Distinct values of ``key`` in every group of the cube over ``dims``.

    Each value's few combinations of dimensions are gathered first.  Values with the same
    combinations are then counted together, so no row is copied for each grouping.
    """
    cells = rows.where(c(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(F.struct(*dims))).alias("cells"))
    cells = cells.groupBy("cells").agg(F.count(F.lit(1)).alias(name))

    def summed_over(out: Sequence[bool]) -> Column:
        group = lambda x: F.struct(*[(F.nullif(x[d], x[d]) if o else x[d]).alias(d) for d, o in zip(dims, out)],
                                   *[F.lit(o).alias(f) for f, o in zip(flags, out)])
        return F.array_distinct(F.transform("cells", group))

    groups = F.flatten(F.array(*[summed_over(out) for out in product([False, True], repeat=len(dims))]))
    return cells.select(name, F.explode(groups).alias("g")).groupBy("g").agg(F.sum(name).alias(name)).select("g.*", name)


def revenue_bridge(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Lines and revenue from the export to the reported fact, step by step.

    The first five entries add up to ``reported``: what cleaning drops counts negatively, and
    what repeated headers add counts once for each further header.
    """
    headers = type_orders(raw_orders).groupBy("sales_order_id").agg(
        F.count_if(F.coalesce(all_hold(order_rules()), F.lit(False))).alias("headers"))
    lines = type_order_lines(raw_lines).select(
        "sales_order_id", F.coalesce(all_hold(line_rules()), F.lit(False)).alias("kept"),
        F.coalesce("line_total", F.lit(0)).cast("decimal(19,4)").alias("net"))
    kept, n = c("kept"), c("headers")
    times = {
        "exported": F.lit(1),
        "rejected_lines": F.when(~kept, -1),
        "missing_headers": F.when(kept & n.isNull(), -1),
        "rejected_headers": F.when(kept & (n == 0), -1),
        "repeated_headers": F.when(kept & (n > 1), n - 1),
        "reported": F.when(kept, n),
    }
    sums = lines.join(headers, "sales_order_id", "left").agg(*[
        F.struct(F.lit(entry).alias("entry"), F.coalesce(F.sum(t), F.lit(0)).cast("bigint").alias("line_count"),
                 F.coalesce(F.sum(c("net") * t.cast("decimal(9,0)")), F.lit(0)).cast(DEC).alias("net_revenue")).alias(entry)
        for entry, t in times.items()])
    return sums.select(F.inline(F.array(*times)))


def purchase_reasons(orders: DataFrame, lines: DataFrame, order_reasons: DataFrame, reasons: DataFrame) -> DataFrame:
    """Reasons behind online sales, by orders and revenue, the most frequent first.

    An order counts once for each different reason it names, however often its header or the
    reason was sent.  ``net_revenue`` gives every reason the whole order; ``shared_revenue``
    splits it evenly between them, so it adds up to the revenue of all orders with a reason.
    Blank reasons count as none; ids missing from the list of reasons keep a NULL name.
    """
    online = orders.where("online_order_flag").select("sales_order_id").distinct()
    named = order_reasons.select("sales_order_id", parse_int("sales_reason_id").alias("sales_reason_id"))
    named = named.where(c("sales_reason_id").isNotNull()).distinct().join(online, "sales_order_id", "left_semi")
    net = lines.groupBy("sales_order_id").agg(F.sum("line_total").alias("net"))
    count = named.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("named"))
    per = named.join(count, "sales_order_id").join(net, "sales_order_id").groupBy("sales_reason_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("net").cast(DEC).alias("net_revenue"),
        F.sum(c("net") / c("named")).cast(DEC).alias("shared_revenue"))
    names = reasons.select(parse_int("sales_reason_id").alias("sales_reason_id"), c("name").alias("reason_name"), "reason_type")
    return per.join(names.dropDuplicates(["sales_reason_id"]), "sales_reason_id", "left").select(
        "sales_reason_id", "reason_name", "reason_type", "order_count", "net_revenue", "shared_revenue").orderBy(
        c("order_count").desc(), "sales_reason_id")
