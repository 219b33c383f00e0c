"""DuckDB SQL stating what some queries return, used to check the Spark jobs.

The statements read the raw tables as views named after them.  They spell out
the typing rules and each query's semantics independently of the Spark code;
shared steps (typing, the fact) are common table expressions composed below.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{3}})?)?') "
            f"THEN try_strptime({x}, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END")


def _int(x: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {t}) END"


def _money(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({x}) AS DECIMAL(19,4)) END")


def _flag(x: str) -> str:
    return f"CASE WHEN {x} IN ('1','true','TRUE') THEN true WHEN {x} IN ('0','false','FALSE') THEN false END"


TYPED_ORDERS_SQL = f"""
SELECT sales_order_id, {_int('revision_number')} AS revision_number, {_ts('order_date')} AS order_date,
       {_ts('due_date')} AS due_date, {_ts('ship_date')} AS ship_date, {_int('status')} AS status,
       {_flag('online_order_flag')} AS online_order_flag, sales_order_number, purchase_order_number, account_number,
       customer_id, sales_person_id, territory_id, bill_to_address_id, ship_to_address_id, ship_method_id,
       credit_card_id, credit_card_approval_code, currency_rate_id, {_money('sub_total')} AS sub_total,
       {_money('tax_amt')} AS tax_amt, {_money('freight')} AS freight, {_money('total_due')} AS total_due, comment,
       {_ts('modified_date')} AS modified_date, export_file
FROM sales_order_header"""

CLEAN_ORDERS_SQL = f"""
SELECT * EXCLUDE (modified_date, export_file) FROM ({TYPED_ORDERS_SQL})
WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL"""

TYPED_LINES_SQL = f"""
SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, {_int('order_qty')} AS order_qty, product_id,
       special_offer_id, {_money('unit_price')} AS unit_price, {_money('unit_price_discount')} AS unit_price_discount,
       {_money('line_total')} AS line_total
FROM sales_order_detail"""

CLEAN_ORDER_LINES_SQL = f"""
SELECT * FROM ({TYPED_LINES_SQL})
WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND order_qty IS NOT NULL
  AND product_id IS NOT NULL AND unit_price IS NOT NULL"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, person_id, store_id, territory_id, account_number,
       CAST(regexp_extract(export_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS export_date
FROM customer_export WHERE customer_id IS NOT NULL AND (person_id IS NOT NULL OR store_id IS NOT NULL)"""

CLEAN_TERRITORIES_SQL = f"""
SELECT * FROM (
  SELECT {_int('territory_id', 'BIGINT')} AS territory_id, name AS territory_name, country_region_code,
         territory_group, {_money('sales_ytd')} AS sales_ytd, {_money('sales_last_year')} AS sales_last_year,
         {_money('cost_ytd')} AS cost_ytd, {_money('cost_last_year')} AS cost_last_year,
         {_ts('modified_date')} AS modified_date
  FROM sales_territory)
WHERE territory_id IS NOT NULL AND territory_name IS NOT NULL"""

READ_STORE_RECORDS_SQL = """
WITH p AS (SELECT export_file, string_split(regexp_replace(value, '&\\|$', ''), '+|') AS f FROM store_lines)
SELECT export_file, f[1] AS store_id, f[2] AS store_name, f[3] AS sales_person_id, f[4] AS demographics,
       f[5] AS row_guid, f[6] AS modified_date FROM p"""

FACT_SQL = f"""
SELECT CAST(l.sales_order_id AS VARCHAR) || '-' || CAST(l.sales_order_detail_id AS VARCHAR) AS sales_order_line_key,
       l.sales_order_id, l.sales_order_detail_id, o.sales_order_number, o.purchase_order_number,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(o.due_date, '%Y%m%d') AS INTEGER) AS due_date_key,
       CAST(strftime(o.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
       o.customer_id AS customer_key, l.product_id AS product_key, o.territory_id AS territory_key,
       o.sales_person_id AS salesperson_key, l.special_offer_id, o.status AS order_status, o.online_order_flag,
       l.order_qty, l.unit_price, l.unit_price_discount,
       CAST(l.order_qty * l.unit_price AS DECIMAL(19,4)) AS gross_sales_amount,
       CAST(round(round(CAST(l.order_qty * l.unit_price AS DECIMAL(19,4)) * l.unit_price_discount, 7), 4)
            AS DECIMAL(19,4)) AS discount_amount,
       l.line_total AS net_sales_amount
FROM ({CLEAN_ORDER_LINES_SQL}) l JOIN ({CLEAN_ORDERS_SQL}) o ON l.sales_order_id = o.sales_order_id"""


def _with_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_SQL}),\n fm AS (SELECT *, make_date(order_date_key // 10000, " \
           f"(order_date_key // 100) % 100, 1) AS month_start_date FROM fact)\n{body}"


def _aov(net: str, n: str) -> str:
    """Half-up rounding of net / n to 4 places, exactly, via integers."""
    u = f"CAST({net} * 10000 AS HUGEINT)"
    return (f"CAST(CASE WHEN {net} IS NULL OR {n} = 0 THEN NULL WHEN {u} >= 0 "
            f"THEN (2 * {u} + {n}) // (2 * {n}) ELSE -((2 * (-{u}) + {n}) // (2 * {n})) END "
            f"AS DECIMAL(38,0)) / 10000")


MONTHLY_REVENUE_SQL = _with_fact("""
SELECT CAST(year(month_start_date) AS INTEGER) AS year_number, CAST(month(month_start_date) AS INTEGER) AS month_number,
       monthname(month_start_date) AS month_name, month_start_date,
       count(DISTINCT sales_order_id) AS order_count, CAST(sum(order_qty) AS BIGINT) AS total_order_qty,
       CAST(sum(gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
       CAST(sum(discount_amount) AS DECIMAL(29,4)) AS discount_amount,
       CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
FROM fm GROUP BY month_start_date""")

MONTHLY_TERRITORY_SALES_SQL = _with_fact(f"""
, t AS ({CLEAN_TERRITORIES_SQL}),
agg AS (
  SELECT fm.month_start_date, t.territory_id AS territory_key, t.territory_name, t.country_region_code,
         t.territory_group, count(DISTINCT fm.sales_order_id) AS order_count,
         count(DISTINCT fm.customer_key) AS customer_count, CAST(sum(fm.order_qty) AS BIGINT) AS total_order_qty,
         CAST(sum(fm.gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
         CAST(sum(fm.discount_amount) AS DECIMAL(29,4)) AS discount_amount,
         CAST(sum(fm.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
  FROM fm LEFT JOIN t ON fm.territory_key = t.territory_id
  GROUP BY ALL)
SELECT CAST(year(month_start_date) AS INTEGER) AS year_number, CAST(month(month_start_date) AS INTEGER) AS month_number,
       monthname(month_start_date) AS month_name, month_start_date, territory_key, territory_name,
       country_region_code, territory_group, order_count, customer_count, total_order_qty, gross_revenue,
       discount_amount, net_revenue, CAST({_aov('net_revenue', 'order_count')} AS DECIMAL(19,4)) AS avg_order_value
FROM agg""").replace("\n, t AS", ",\n t AS")

DIM_DATE_SQL = f"""
WITH d AS (
  SELECT DISTINCT CAST(x AS DATE) AS d FROM ({CLEAN_ORDERS_SQL}) o,
  LATERAL (SELECT unnest([o.order_date, o.due_date, o.ship_date]) AS x) WHERE x IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, CAST(year(d) AS INTEGER) AS year_number,
       CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_number,
       dayname(d) AS day_of_week_name, CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(d) AS DATE) AS month_end_date, d = last_day(d) AS is_month_end,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM d"""

CHANNEL_MONTHLY_MIX_SQL = _with_fact("""
, per AS (
  SELECT month_start_date, CASE WHEN online_order_flag THEN 'online' WHEN NOT online_order_flag THEN 'offline'
         ELSE 'unknown' END AS channel, count(DISTINCT sales_order_id) AS order_count,
         CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
  FROM fm GROUP BY ALL)
SELECT *, CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY month_start_date) AS DOUBLE), 0)
       AS net_share FROM per""").replace("\n, per AS", ",\n per AS")

TOP_CUSTOMERS_PER_TERRITORY_SQL = _with_fact("""
, per AS (
  SELECT territory_key, customer_key, CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
  FROM fm WHERE customer_key IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY territory_key ORDER BY net_revenue DESC NULLS LAST, customer_key)
         AS INTEGER) AS position FROM per)
SELECT territory_key, position, customer_key, net_revenue FROM ranked WHERE position <= 10""").replace(
    "\n, per AS", ",\n per AS")

COPURCHASE_PAIRS_SQL = _with_fact("""
, op AS (SELECT DISTINCT sales_order_id, product_key FROM fact WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS order_count
FROM op a JOIN op b ON a.sales_order_id = b.sales_order_id AND a.product_key < b.product_key
GROUP BY ALL HAVING count(*) >= 2""").replace("\n, op AS", ",\n op AS")

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT 'order' AS entity, sales_order_id AS record_id,
       list_sort(list_filter([CASE WHEN sales_order_id IS NULL THEN 'order_id_not_null' END,
                              CASE WHEN customer_id IS NULL THEN 'customer_id_not_null' END,
                              CASE WHEN order_date IS NULL THEN 'order_date_not_null' END], lambda x: x IS NOT NULL))
         AS failed_rules
FROM ({TYPED_ORDERS_SQL}) WHERE sales_order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
UNION ALL
SELECT 'line', sales_order_detail_id,
       list_sort(list_filter([CASE WHEN sales_order_id IS NULL THEN 'order_id_not_null' END,
                              CASE WHEN sales_order_detail_id IS NULL THEN 'line_id_not_null' END,
                              CASE WHEN order_qty IS NULL THEN 'quantity_not_null' END,
                              CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
                              CASE WHEN unit_price IS NULL THEN 'unit_price_not_null' END], lambda x: x IS NOT NULL))
FROM ({TYPED_LINES_SQL}) WHERE sales_order_id IS NULL OR sales_order_detail_id IS NULL OR order_qty IS NULL
  OR product_id IS NULL OR unit_price IS NULL"""

PROMOTION_IMPACT_SQL = _with_fact("""
, per AS (
  SELECT special_offer_id, count(DISTINCT sales_order_id) AS order_count, count(*) AS line_count,
         CAST(sum(order_qty) AS BIGINT) AS units, CAST(sum(gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
         CAST(sum(discount_amount) AS DECIMAL(29,4)) AS discount_amount,
         CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue,
         avg(CAST(unit_price_discount AS DOUBLE)) AS avg_discount_rate
  FROM fact GROUP BY ALL)
SELECT *, CAST(net_revenue AS DOUBLE) / NULLIF(order_count, 0) AS net_per_order,
       CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS net_share
FROM per""").replace("\n, per AS", ",\n per AS")

ONLINE_ORDERS_SQL = f"""
SELECT l.sales_order_id, l.sales_order_detail_id, o.order_date, o.customer_id, o.territory_id, o.status,
       l.product_id, l.special_offer_id, l.order_qty, l.unit_price, l.unit_price_discount, l.line_total
FROM ({CLEAN_ORDER_LINES_SQL}) l JOIN ({CLEAN_ORDERS_SQL}) o ON l.sales_order_id = o.sales_order_id
WHERE o.online_order_flag"""


TERRITORY_YEAR_OVER_YEAR_SQL = _with_fact("""
, y AS (SELECT territory_key, CAST(order_date_key // 10000 AS INTEGER) AS year_number,
               CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue FROM fact GROUP BY ALL)
SELECT a.territory_key, a.year_number, a.net_revenue, b.net_revenue AS previous_year_net,
       CASE WHEN b.net_revenue IS NULL OR b.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue - b.net_revenue AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.territory_key IS NOT DISTINCT FROM b.territory_key AND b.year_number = a.year_number - 1
""").replace("\n, y AS", ",\n y AS")

NEW_VS_RETURNING_REVENUE_SQL = _with_fact("""
, per AS (SELECT customer_key, month_start_date, sum(net_sales_amount) AS net FROM fm
          WHERE customer_key IS NOT NULL GROUP BY ALL),
f AS (SELECT *, month_start_date = min(month_start_date) OVER (PARTITION BY customer_key) AS is_new FROM per)
SELECT month_start_date, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(net) FILTER (WHERE is_new), 0) AS DECIMAL(29,4)) AS new_net,
       CAST(coalesce(sum(net) FILTER (WHERE NOT is_new), 0) AS DECIMAL(29,4)) AS returning_net
FROM f GROUP BY month_start_date""").replace("\n, per AS", ",\n per AS")

CUSTOMER_COHORT_RETENTION_SQL = _with_fact("""
, act AS (SELECT DISTINCT customer_key, month_start_date FROM fm WHERE customer_key IS NOT NULL),
c AS (SELECT *, min(month_start_date) OVER (PARTITION BY customer_key) AS cohort_month FROM act),
o AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start_date) AS INTEGER) AS month_offset,
             count(*) AS active_customers FROM c GROUP BY ALL),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM o WHERE month_offset = 0)
SELECT o.cohort_month, o.month_offset, s.cohort_size, o.active_customers,
       o.active_customers / s.cohort_size AS retention
FROM o JOIN s USING (cohort_month)""").replace("\n, act AS", ",\n act AS")

SALESPERSON_MONTHLY_RANK_SQL = _with_fact("""
, m AS (SELECT month_start_date, salesperson_key, CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue,
               count(DISTINCT sales_order_id) AS order_count FROM fm WHERE salesperson_key IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY month_start_date ORDER BY net_revenue DESC NULLS LAST) AS INTEGER)
       AS month_rank FROM m""").replace("\n, m AS", ",\n m AS")

CUSTOMER_RFM_SQL = _with_fact("""
, po AS (SELECT customer_key, sales_order_id, make_date(order_date_key // 10000, (order_date_key // 100) % 100,
                order_date_key % 100) AS d, sum(net_sales_amount) AS net
         FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key, sales_order_id, order_date_key),
m AS (SELECT customer_key, CAST(date_diff('day', max(d), DATE '2025-07-01') AS INTEGER) AS recency_days,
             count(DISTINCT sales_order_id) AS frequency, CAST(sum(net) AS DECIMAL(29,4)) AS monetary
      FROM po WHERE d < DATE '2025-07-01' GROUP BY customer_key),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fc,
             quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS mc FROM m),
s AS (SELECT m.*, CAST(1 + len(list_filter(q.rc, lambda x: x > recency_days)) AS INTEGER) AS r_score,
             CAST(1 + len(list_filter(q.fc, lambda x: x < frequency)) AS INTEGER) AS f_score,
             CAST(CASE WHEN monetary IS NULL THEN 1
                  ELSE 1 + len(list_filter(q.mc, lambda x: x < CAST(monetary AS DOUBLE))) END AS INTEGER) AS m_score
      FROM m, q)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion' WHEN r_score >= 3 THEN 'Loyal'
               WHEN f_score >= 3 OR m_score >= 3 THEN 'At-Risk' ELSE 'Lost' END AS segment
FROM s""").replace("\n, po AS", ",\n po AS")

LATEST_ORDER_REVISION_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_ORDERS_SQL})
           WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST,
             revision_number DESC NULLS LAST, export_file DESC NULLS LAST, order_date DESC NULLS LAST,
             due_date DESC NULLS LAST, ship_date DESC NULLS LAST, status DESC NULLS LAST,
             online_order_flag DESC NULLS LAST, customer_id DESC NULLS LAST, sales_person_id DESC NULLS LAST,
             territory_id DESC NULLS LAST, sub_total DESC NULLS LAST, tax_amt DESC NULLS LAST,
             freight DESC NULLS LAST, total_due DESC NULLS LAST) AS rn FROM t)
SELECT sales_order_id, revision_number, order_date, due_date, ship_date, status, online_order_flag, customer_id,
       sales_person_id, territory_id, sub_total, tax_amt, freight, total_due FROM r WHERE rn = 1"""

HEADER_AMOUNTS_MONTHLY_SQL = f"""
WITH l AS ({LATEST_ORDER_REVISION_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start_date, count(*) AS order_count,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS sub_total, CAST(sum(tax_amt) AS DECIMAL(29,4)) AS tax_amt,
       CAST(sum(freight) AS DECIMAL(29,4)) AS freight, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due,
       count(*) FILTER (WHERE sub_total IS NULL OR tax_amt IS NULL OR freight IS NULL OR total_due IS NULL)
         AS null_amount_orders
FROM l GROUP BY ALL"""

ORDER_FULFILMENT_LAG_SQL = f"""
WITH l AS ({LATEST_ORDER_REVISION_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start_date, territory_id, count(*) AS shipped_orders,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS avg_days_to_ship,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE ship_date > due_date) AS late_orders
FROM l WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH h AS ({LATEST_ORDER_REVISION_SQL}),
l AS (SELECT sales_order_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(29,4)) AS lines_total,
             count(*) FILTER (WHERE line_total IS NULL) AS null_line_totals, count(*) AS line_count
      FROM (SELECT DISTINCT * FROM ({CLEAN_ORDER_LINES_SQL})) GROUP BY sales_order_id)
SELECT h.sales_order_id, h.sub_total, l.lines_total, l.null_line_totals, l.line_count,
       CAST(h.sub_total - l.lines_total AS DECIMAL(30,4)) AS difference
FROM h JOIN l USING (sales_order_id)
WHERE h.sub_total IS NULL OR l.null_line_totals > 0 OR h.sub_total <> l.lines_total"""

_EVENTS = """
first AS (SELECT event_id, arg_min_null(customer_id, arrived_at) AS customer_id,
                 arg_min_null(product_id, arrived_at) AS product_id,
                 arg_min_null(interaction_type, arrived_at) AS interaction_type,
                 timezone('UTC', arg_min_null(event_timestamp, arrived_at)) AS event_timestamp,
                 timezone('UTC', min(arrived_at)) AS arrived_at
          FROM interaction_events GROUP BY event_id),
counted AS (SELECT event_id, customer_id, product_id, lower(trim(interaction_type)) AS interaction_type, event_timestamp
            FROM first WHERE lower(trim(interaction_type)) IN ('view', 'add_to_cart', 'purchase')
              AND customer_id IS NOT NULL AND arrived_at <= event_timestamp + INTERVAL 10 MINUTE)"""

DEDUPLICATE_EVENTS_SQL = f"WITH {_EVENTS}\nSELECT * FROM first"

LATE_EVENT_REPORT_SQL = f"""WITH {_EVENTS}
SELECT event_id, customer_id, product_id, event_timestamp, arrived_at,
       CAST(floor(epoch(arrived_at) - epoch(event_timestamp)) AS BIGINT) AS delay_seconds
FROM first WHERE arrived_at > event_timestamp + INTERVAL 10 MINUTE"""

INTERACTION_CONVERSION_SQL = f"""WITH {_EVENTS},
t AS (SELECT DISTINCT product_id, customer_id, interaction_type FROM counted),
p AS (SELECT product_id, count(*) FILTER (WHERE interaction_type = 'view') AS viewers,
             count(*) FILTER (WHERE interaction_type = 'add_to_cart') AS carters,
             count(*) FILTER (WHERE interaction_type = 'purchase') AS buyers FROM t GROUP BY product_id)
SELECT *, CASE WHEN viewers = 0 THEN NULL ELSE carters / viewers END AS view_to_cart,
       CASE WHEN viewers = 0 THEN NULL ELSE buyers / viewers END AS view_to_purchase FROM p"""

INTERACTION_FEATURES_SQL = f"""WITH {_EVENTS},
w AS (SELECT c.*, date_trunc('minute', event_timestamp) - to_minutes(i) AS window_start
      FROM counted c, range(0, 5) r(i))
SELECT customer_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       list_sort(list_distinct(list(product_id))) AS recent_product_ids,
       count(*) FILTER (WHERE interaction_type = 'view') AS view_count,
       count(*) FILTER (WHERE interaction_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE interaction_type = 'purchase') AS purchase_count
FROM w GROUP BY customer_id, window_start"""


def _export_date(x: str) -> str:
    return f"CAST(regexp_extract({x}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)"


CLEAN_PRODUCTS_SQL = f"""
WITH sub AS (SELECT {_int('product_subcategory_id')} AS sid, name AS product_subcategory_name,
                    {_int('product_category_id')} AS product_category_id FROM product_subcategory),
cat AS (SELECT {_int('product_category_id')} AS cid, name AS product_category_name FROM product_category),
p AS (
  SELECT product_id, name AS product_name, product_number, {_flag('make_flag')} AS make_flag,
         {_flag('finished_goods_flag')} AS finished_goods_flag, color,
         {_int('safety_stock_level')} AS safety_stock_level, {_int('reorder_point')} AS reorder_point,
         {_money('standard_cost')} AS standard_cost, {_money('list_price')} AS list_price, size,
         size_unit_measure_code, weight_unit_measure_code, {_money('weight')} AS weight,
         {_int('days_to_manufacture')} AS days_to_manufacture, product_line, class AS product_class, style,
         {_int('product_subcategory_id')} AS product_subcategory_id, {_ts('sell_start_date')} AS sell_start_date,
         {_ts('sell_end_date')} AS sell_end_date, {_ts('discontinued_date')} AS discontinued_date,
         {_ts('modified_date')} AS modified_date, {_export_date('export_file')} AS export_date
  FROM product_export WHERE product_id IS NOT NULL AND name IS NOT NULL)
SELECT p.product_id, p.product_name, p.product_number, p.make_flag, p.finished_goods_flag, p.color,
       p.safety_stock_level, p.reorder_point, p.standard_cost, p.list_price, p.size, p.size_unit_measure_code,
       p.weight_unit_measure_code, p.weight, p.days_to_manufacture, p.product_line, p.product_class, p.style,
       p.product_subcategory_id, sub.product_subcategory_name, sub.product_category_id, cat.product_category_name,
       p.sell_start_date, p.sell_end_date, p.discontinued_date, p.modified_date, p.export_date
FROM p LEFT JOIN sub ON p.product_subcategory_id = sub.sid LEFT JOIN cat ON sub.product_category_id = cat.cid"""

_PRODUCT_TRACKED = ("product_name, product_number, make_flag, finished_goods_flag, color, safety_stock_level, "
                    "reorder_point, standard_cost, list_price, size, size_unit_measure_code, "
                    "weight_unit_measure_code, weight, days_to_manufacture, product_line, product_class, style, "
                    "product_subcategory_id, product_subcategory_name, product_category_id, "
                    "product_category_name, sell_start_date, sell_end_date, discontinued_date")


def _history_sql(snapshots: str, key: str, tracked: str, untracked: tuple[str, ...]) -> str:
    """Gaps and islands over snapshot positions: a version starts where a key appears or changes."""
    cols = [x.strip() for x in tracked.split(",")]
    changed = " OR ".join(f"{x} IS DISTINCT FROM lag({x}) OVER w" for x in cols)
    keep = ", ".join(f"any_value({x}) AS {x}" for x in cols)
    last = "".join(f", arg_max_null({u}, idx) AS {u}" for u in untracked)
    return f"""
WITH s AS (SELECT DISTINCT * FROM ({snapshots})),
d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS idx,
             lead(export_date) OVER (ORDER BY export_date) AS nxt FROM (SELECT DISTINCT export_date FROM s)),
r AS (SELECT s.*, d.idx, d.nxt FROM s JOIN d USING (export_date)),
f AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1 OR {changed} THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY {key} ORDER BY idx)),
v AS (SELECT *, sum(st) OVER (PARTITION BY {key} ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM f)
SELECT {key}, {keep}{last}, CAST(min(export_date) AS TIMESTAMP) AS valid_from,
       CAST(arg_max_null(nxt, idx) AS TIMESTAMP) AS valid_to
FROM v GROUP BY {key}, ver"""


PRODUCT_VERSIONS_SQL = _history_sql(CLEAN_PRODUCTS_SQL, "product_id", _PRODUCT_TRACKED, ("modified_date",))

PRODUCT_HISTORY_SQL = f"""
SELECT product_id, product_name, product_number, make_flag, finished_goods_flag, color, safety_stock_level, reorder_point,
       standard_cost, list_price, size, size_unit_measure_code, weight_unit_measure_code, weight, days_to_manufacture,
       product_line, product_class, style, product_subcategory_id, product_subcategory_name, product_category_id,
       product_category_name, sell_start_date, sell_end_date, discontinued_date, modified_date, valid_from, valid_to
FROM ({PRODUCT_VERSIONS_SQL})"""


def _decode(x: str, pairs: dict[str, str]) -> str:
    return "CASE " + " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in pairs.items()) + " END"


DIM_PRODUCT_SQL = f"""
SELECT product_id AS product_key, product_id, product_name, product_number, product_category_id,
       product_category_name, product_subcategory_id, product_subcategory_name, make_flag, finished_goods_flag,
       color, size, weight, standard_cost, list_price, days_to_manufacture,
       product_line, {_decode('product_line', {'R': 'Road', 'M': 'Mountain', 'T': 'Touring', 'S': 'Standard'})}
         AS product_line_name,
       product_class, {_decode('product_class', {'H': 'High', 'M': 'Medium', 'L': 'Low'})} AS product_class_name,
       style, {_decode('style', {'W': 'Women', 'M': 'Men', 'U': 'Universal'})} AS style_name,
       sell_start_date, sell_end_date, discontinued_date
FROM ({PRODUCT_HISTORY_SQL}) WHERE valid_to IS NULL"""

PRODUCT_POPULARITY_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}),
g AS (
  SELECT d.product_key, d.product_name, d.product_category_name, d.product_subcategory_name,
         count(DISTINCT fact.sales_order_id) AS distinct_order_count, count(*) AS line_count,
         CAST(sum(fact.order_qty) AS BIGINT) AS total_order_qty,
         CAST(sum(fact.gross_sales_amount) AS DECIMAL(29,4)) AS gross_sales_amount,
         CAST(sum(fact.discount_amount) AS DECIMAL(29,4)) AS discount_amount,
         CAST(sum(fact.net_sales_amount) AS DECIMAL(29,4)) AS net_sales_amount
  FROM fact LEFT JOIN d ON fact.product_key = d.product_key GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_order_qty DESC NULLS LAST, net_sales_amount DESC NULLS LAST)
              AS INTEGER) AS popularity_rank_by_qty,
       CAST(dense_rank() OVER (ORDER BY net_sales_amount DESC NULLS LAST, total_order_qty DESC NULLS LAST)
              AS INTEGER) AS popularity_rank_by_revenue
FROM g""").replace("\n, d AS", ",\n d AS")

_PERSON_FIELDS = ("business_entity_id", "person_type", "name_style", "title", "first_name", "middle_name",
                  "last_name", "suffix", "email_promotion", "additional_contact_info", "demographics", "row_guid",
                  "modified_date")

READ_PERSON_RECORDS_SQL = f"""
WITH p AS (SELECT export_file, string_split(regexp_replace(value, '&\\|$', ''), '+|') AS f FROM person_lines)
SELECT export_file, {", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(_PERSON_FIELDS))} FROM p"""

CLEAN_PERSONS_SQL = f"""
SELECT * FROM (
  SELECT {_int('business_entity_id', 'BIGINT')} AS business_entity_id, person_type,
         {_flag('name_style')} AS name_style, title, first_name, middle_name, last_name, suffix,
         {_int('email_promotion')} AS email_promotion, demographics, {_ts('modified_date')} AS modified_date,
         {_export_date('export_file')} AS export_date
  FROM ({READ_PERSON_RECORDS_SQL}))
WHERE business_entity_id IS NOT NULL AND (first_name IS NOT NULL OR last_name IS NOT NULL)"""

CLEAN_STORES_SQL = f"""
SELECT * FROM (
  SELECT {_int('store_id', 'BIGINT')} AS store_id, store_name, {_int('sales_person_id', 'BIGINT')} AS sales_person_id,
         demographics, {_ts('modified_date')} AS modified_date, {_export_date('export_file')} AS export_date
  FROM ({READ_STORE_RECORDS_SQL}))
WHERE store_id IS NOT NULL AND store_name IS NOT NULL"""

_NAME = "trim(concat_ws(' ', p.title, p.first_name, p.middle_name, p.last_name, p.suffix))"

CUSTOMER_SNAPSHOT_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), p AS ({CLEAN_PERSONS_SQL}), s AS ({CLEAN_STORES_SQL}),
j AS (SELECT c.*, {_NAME} AS pname, s.store_name AS sname, p.business_entity_id AS pid
      FROM c LEFT JOIN p ON c.person_id = p.business_entity_id AND c.export_date = p.export_date
             LEFT JOIN s ON c.store_id = s.store_id AND c.export_date = s.export_date)
SELECT export_date, customer_id, CASE WHEN store_id IS NOT NULL THEN 'Store' ELSE 'Individual' END AS customer_type,
       account_number, person_id, store_id, territory_id,
       CASE WHEN store_id IS NOT NULL THEN sname ELSE coalesce(pname, '') END AS customer_name,
       coalesce(pname, '') AS person_name, sname AS store_name
FROM j"""

CUSTOMER_HISTORY_SQL = _history_sql(
    CUSTOMER_SNAPSHOT_SQL, "customer_id",
    "customer_type, account_number, person_id, store_id, territory_id, customer_name, person_name, store_name", ())

DIM_CUSTOMER_SQL = f"""
SELECT customer_id AS customer_key, customer_id, customer_type, account_number, person_id, store_id, territory_id,
       customer_name, person_name, store_name
FROM ({CUSTOMER_HISTORY_SQL}) WHERE valid_to IS NULL"""

CUSTOMER_VALUE_SQL = _with_fact(f"""
, dc AS ({DIM_CUSTOMER_SQL}), t AS ({CLEAN_TERRITORIES_SQL}),
g AS (
  SELECT dc.customer_key, dc.customer_name, dc.customer_type, dc.store_name, t.territory_id AS territory_key,
         t.territory_name, t.territory_group, count(DISTINCT fact.sales_order_id) AS order_count,
         CAST(sum(fact.order_qty) AS BIGINT) AS total_order_qty,
         CAST(sum(fact.gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
         CAST(sum(fact.discount_amount) AS DECIMAL(29,4)) AS discount_amount,
         CAST(sum(fact.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue,
         min(make_date(fact.order_date_key // 10000, (fact.order_date_key // 100) % 100, fact.order_date_key % 100))
           AS first_order_date,
         max(make_date(fact.order_date_key // 10000, (fact.order_date_key // 100) % 100, fact.order_date_key % 100))
           AS last_order_date
  FROM fact LEFT JOIN dc ON fact.customer_key = dc.customer_key LEFT JOIN t ON fact.territory_key = t.territory_id
  GROUP BY ALL)
SELECT customer_key, customer_name, customer_type, store_name, territory_key, territory_name, territory_group,
       order_count, total_order_qty, gross_revenue, discount_amount, net_revenue,
       CAST({_aov('net_revenue', 'order_count')} AS DECIMAL(19,4)) AS avg_order_value, first_order_date,
       last_order_date,
       CAST(dense_rank() OVER (ORDER BY net_revenue DESC NULLS LAST, order_count DESC NULLS LAST) AS INTEGER)
         AS rank_by_customer_value
FROM g""").replace("\n, dc AS", ",\n dc AS")


DIM_TERRITORY_SQL = f"""
SELECT territory_id AS territory_key, territory_id, territory_name, country_region_code, territory_group, sales_ytd,
       sales_last_year, cost_ytd, cost_last_year FROM ({CLEAN_TERRITORIES_SQL})"""

DIM_SALESPERSON_SQL = f"""
WITH ids AS (SELECT DISTINCT sales_person_id AS salesperson_key FROM ({CLEAN_ORDERS_SQL}) WHERE sales_person_id IS NOT NULL),
p AS (SELECT * FROM ({CLEAN_PERSONS_SQL}) WHERE export_date = (SELECT max(export_date) FROM ({CLEAN_PERSONS_SQL})))
SELECT ids.salesperson_key, p.business_entity_id AS sales_person_id, coalesce({_NAME}, '') AS salesperson_name,
       p.person_type, p.email_promotion
FROM ids LEFT JOIN p ON ids.salesperson_key = p.business_entity_id"""

SALESPERSON_PERFORMANCE_SQL = _with_fact(f"""
, sp AS ({DIM_SALESPERSON_SQL}), t AS ({CLEAN_TERRITORIES_SQL}),
g AS (
  SELECT sp.salesperson_key, sp.salesperson_name, sp.person_type, t.territory_id AS territory_key, t.territory_name,
         t.territory_group, count(DISTINCT fact.sales_order_id) AS order_count,
         count(DISTINCT fact.customer_key) AS customer_count, CAST(sum(fact.order_qty) AS BIGINT) AS total_order_qty,
         CAST(sum(fact.gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
         CAST(sum(fact.discount_amount) AS DECIMAL(29,4)) AS discount_amount,
         CAST(sum(fact.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
  FROM fact LEFT JOIN sp ON fact.salesperson_key = sp.salesperson_key
            LEFT JOIN t ON fact.territory_key = t.territory_id
  WHERE fact.salesperson_key IS NOT NULL GROUP BY ALL)
SELECT *, CAST({_aov('net_revenue', 'order_count')} AS DECIMAL(19,4)) AS avg_order_value,
       CAST(dense_rank() OVER (ORDER BY net_revenue DESC NULLS LAST, order_count DESC NULLS LAST) AS INTEGER)
         AS rank_by_revenue
FROM g""").replace("\n, sp AS", ",\n sp AS")

CATEGORY_REVENUE_TREND_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}),
m AS (SELECT fm.month_start_date, d.product_category_name, CAST(sum(fm.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
      FROM fm LEFT JOIN d ON fm.product_key = d.product_key GROUP BY ALL)
SELECT a.month_start_date, a.product_category_name, a.net_revenue,
       CAST(a.net_revenue AS DOUBLE) / NULLIF(CAST(sum(a.net_revenue) OVER (PARTITION BY a.month_start_date) AS DOUBLE), 0)
         AS share_of_month,
       b.net_revenue AS previous_month_net,
       CASE WHEN b.net_revenue IS NULL OR b.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue - b.net_revenue AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) END AS change_pct
FROM m a LEFT JOIN m b ON b.month_start_date = a.month_start_date - INTERVAL 1 MONTH
  AND a.product_category_name IS NOT DISTINCT FROM b.product_category_name""").replace("\n, d AS", ",\n d AS")

TERRITORY_AOV_TREND_SQL = _with_fact(f"""
, dc AS ({DIM_CUSTOMER_SQL}),
g AS (SELECT fm.month_start_date, dc.territory_id AS customer_territory_id,
             count(DISTINCT fm.sales_order_id) AS order_count,
             CAST(sum(fm.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
      FROM fm LEFT JOIN dc ON fm.customer_key = dc.customer_key GROUP BY ALL)
SELECT *, CAST({_aov('net_revenue', 'order_count')} AS DECIMAL(19,4)) AS avg_order_value FROM g""").replace(
    "\n, dc AS", ",\n dc AS")

DAILY_SALES_SUMMARY_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}), dc AS ({DIM_CUSTOMER_SQL}),
g AS (SELECT make_date(fact.order_date_key // 10000, (fact.order_date_key // 100) % 100, fact.order_date_key % 100)
               AS order_date, d.product_category_name, dc.territory_id AS customer_territory_id,
             CAST(sum(fact.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue,
             count(DISTINCT fact.sales_order_id) AS order_count
      FROM fact LEFT JOIN d ON fact.product_key = d.product_key LEFT JOIN dc ON fact.customer_key = dc.customer_key
      GROUP BY ALL)
SELECT *, CAST({_aov('net_revenue', 'order_count')} AS DECIMAL(19,4)) AS avg_order_value FROM g""").replace(
    "\n, d AS", ",\n d AS")

PRICE_REALIZATION_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}),
g AS (SELECT product_key, CAST(sum(order_qty) AS BIGINT) AS units, CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue
      FROM fact WHERE net_sales_amount IS NOT NULL AND order_qty IS NOT NULL GROUP BY product_key)
SELECT d.product_key, d.list_price, g.units, g.net_revenue,
       CASE WHEN g.units = 0 THEN NULL ELSE CAST(g.net_revenue AS DOUBLE) / g.units END AS net_per_unit,
       CASE WHEN g.units = 0 OR d.list_price IS NULL OR d.list_price = 0 THEN NULL
            ELSE CAST(g.net_revenue AS DOUBLE) / g.units / CAST(d.list_price AS DOUBLE) END AS realization
FROM g JOIN d ON g.product_key = d.product_key""").replace("\n, d AS", ",\n d AS")

TOP_PRODUCTS_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}),
g AS (SELECT product_key, CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS revenue,
             CAST(sum(order_qty) AS DECIMAL(29,4)) AS units FROM fact WHERE product_key IS NOT NULL GROUP BY product_key),
m AS (SELECT 'revenue' AS metric, product_key, revenue AS value FROM g
      UNION ALL SELECT 'units', product_key, units FROM g),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, product_key) AS INTEGER)
             AS position FROM m)
SELECT r.metric, r.position, r.product_key, d.product_name, r.value
FROM r LEFT JOIN d ON r.product_key = d.product_key WHERE r.position <= 10""").replace("\n, d AS", ",\n d AS")

OFFER_PRODUCTS_SQL = f"""
WITH d AS ({DIM_PRODUCT_SQL}),
g AS (SELECT special_offer_id, product_id, min(unit_price_discount) AS min_discount_rate,
             max(unit_price_discount) AS max_discount_rate, count(*) AS line_count
      FROM ({CLEAN_ORDER_LINES_SQL}) WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT g.special_offer_id, g.product_id, d.product_name, g.min_discount_rate, g.max_discount_rate, g.line_count
FROM g LEFT JOIN d ON g.product_id = d.product_key"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH h AS (SELECT product_id, valid_from, valid_to, list_price,
                  lag(list_price) OVER w AS old_price, lag(valid_to) OVER w AS prev_to, lag(valid_from) OVER w AS prev_from
           FROM ({PRODUCT_HISTORY_SQL}) WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from AS changed_at, old_price, list_price AS new_price,
       CASE WHEN old_price IS NULL OR old_price = 0 THEN NULL
            ELSE CAST(list_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS pct_change
FROM h WHERE prev_from IS NOT NULL AND valid_from = prev_to AND list_price IS DISTINCT FROM old_price"""

PRODUCT_AS_OF_SQL = f"""
SELECT product_id, product_name, list_price, product_category_name, product_subcategory_name, valid_from, valid_to
FROM ({PRODUCT_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2025-03-15 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-03-15 00:00:00' < valid_to)"""

SALES_AT_HISTORICAL_ATTRIBUTES_SQL = _with_fact(f"""
, h AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_id) AS is_first FROM ({PRODUCT_HISTORY_SQL})),
x AS (SELECT fm.*, CAST(make_date(fm.order_date_key // 10000, (fm.order_date_key // 100) % 100,
                                  fm.order_date_key % 100) AS TIMESTAMP) AS day FROM fm)
SELECT x.month_start_date, h.product_category_name, CAST(sum(x.net_sales_amount) AS DECIMAL(29,4)) AS net_revenue,
       count(DISTINCT x.sales_order_id) AS order_count
FROM x LEFT JOIN h ON x.product_key = h.product_id AND (h.is_first OR h.valid_from <= x.day)
  AND (h.valid_to IS NULL OR x.day < h.valid_to)
GROUP BY ALL""").replace("\n, h AS", ",\n h AS")

LATE_ARRIVING_LINES_SQL = f"""
WITH l AS (SELECT *, {_export_date('export_file')} AS line_export_date FROM (
             SELECT sales_order_id, sales_order_detail_id, {_int('order_qty')} AS order_qty, product_id,
                    {_money('unit_price')} AS unit_price, {_money('line_total')} AS line_total, export_file
             FROM sales_order_detail)
           WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND order_qty IS NOT NULL
             AND product_id IS NOT NULL AND unit_price IS NOT NULL),
f AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start_date, l.line_total, l.line_export_date
      FROM l JOIN ({CLEAN_ORDERS_SQL}) o ON l.sales_order_id = o.sales_order_id)
SELECT month_start_date, count(*) AS late_lines, CAST(sum(line_total) AS DECIMAL(29,4)) AS late_net,
       max(line_export_date) AS latest_export_date
FROM f WHERE line_export_date > last_day(month_start_date) GROUP BY month_start_date"""

CLEAN_REVIEWS_SQL = f"""
SELECT DISTINCT product_review_id, product_id, reviewer_name, {_ts('review_date')} AS review_date,
       CAST(trim(rating) AS INTEGER) AS rating,
       lower(trim(regexp_replace(regexp_replace(comments, '<[^>]*>', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')))
         AS comment_text
FROM product_review WHERE regexp_full_match(trim(rating), '[0-9]+') AND TRY_CAST(trim(rating) AS INTEGER) BETWEEN 1 AND 5"""

REVIEW_RATINGS_SQL = f"""
WITH r AS ({CLEAN_REVIEWS_SQL}), d AS ({DIM_PRODUCT_SQL})
SELECT d.product_category_name, count(*) AS review_count, count(DISTINCT r.product_id) AS product_count,
       avg(r.rating) AS avg_rating
FROM r LEFT JOIN d ON r.product_id = d.product_key GROUP BY ALL"""

LOWEST_RATED_PRODUCTS_SQL = f"""
WITH r AS ({CLEAN_REVIEWS_SQL}), d AS ({DIM_PRODUCT_SQL}),
g AS (SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating FROM r GROUP BY product_id),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_rating, review_count DESC, product_id) AS INTEGER) AS position FROM g)
SELECT k.position, k.product_id, d.product_name, d.product_category_name, k.review_count, k.avg_rating
FROM k LEFT JOIN d ON k.product_id = d.product_key WHERE k.position <= 10"""

PRODUCT_PERFORMANCE_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}), r AS ({CLEAN_REVIEWS_SQL}),
sa AS (SELECT product_key, CAST(sum(order_qty) AS BIGINT) AS units_sold,
              CAST(sum(gross_sales_amount) AS DECIMAL(29,4)) AS gross_revenue,
              CAST(sum(discount_amount) AS DECIMAL(29,4)) AS discount_amount,
              CAST(sum(net_sales_amount) AS DECIMAL(29,4)) AS net_revenue FROM fact GROUP BY product_key),
ra AS (SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating FROM r GROUP BY product_id)
SELECT d.product_key, d.product_name, d.product_category_name, sa.units_sold, sa.gross_revenue, sa.discount_amount,
       sa.net_revenue, coalesce(ra.review_count, 0) AS review_count, ra.avg_rating
FROM d LEFT JOIN sa ON d.product_key = sa.product_key LEFT JOIN ra ON d.product_key = ra.product_id""").replace(
    "\n, d AS", ",\n d AS")

CART_ITEM_DETAILS_SQL = f"""
WITH d AS ({DIM_PRODUCT_SQL})
SELECT c.shopping_cart_item_id, c.shopping_cart_id, c.product_id, {_int('c.quantity')} AS quantity,
       {_ts('c.date_created')} AS date_created, d.product_name, d.list_price, d.product_category_name
FROM cart_item c LEFT JOIN d ON c.product_id = d.product_key"""

RFM_SEGMENT_SHARE_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL})
SELECT segment, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY segment"""

TRENDING_PRODUCTS_SQL = _with_fact(f"""
, d AS ({DIM_PRODUCT_SQL}),
i AS (SELECT l.product_id, o.order_date AS t FROM ({CLEAN_ORDER_LINES_SQL}) l JOIN ({CLEAN_ORDERS_SQL}) o USING (sales_order_id)
      UNION ALL SELECT product_id, review_date FROM ({CLEAN_REVIEWS_SQL})
      UNION ALL SELECT product_id, {_ts('date_created')} FROM cart_item),
w AS (SELECT i.product_id, wd.window_days FROM i, (VALUES (7), (30)) wd(window_days)
      WHERE i.product_id IS NOT NULL AND i.t IS NOT NULL AND i.t <= TIMESTAMP '2025-07-01 00:00:00'
        AND i.t > TIMESTAMP '2025-07-01 00:00:00' - to_days(wd.window_days)),
g AS (SELECT product_id, window_days, count(*) AS total_interactions FROM w GROUP BY ALL)
SELECT g.product_id, d.product_name, d.product_category_name AS category, g.total_interactions,
       CAST(dense_rank() OVER (PARTITION BY g.window_days ORDER BY g.total_interactions DESC) AS INTEGER) AS rank,
       CAST(g.window_days AS INTEGER) AS window_days, TIMESTAMP '2025-07-01 00:00:00' AS computed_at
FROM g LEFT JOIN d ON g.product_id = d.product_key""").replace("\n, d AS", ",\n d AS")


TRENDING_COMPARISON_SQL = f"""
WITH t AS ({TRENDING_PRODUCTS_SQL}),
a AS (SELECT * FROM t WHERE window_days = 7), b AS (SELECT * FROM t WHERE window_days = 30)
SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.product_name, b.product_name) AS product_name,
       a.total_interactions AS interactions_7d, a.rank AS rank_7d, b.total_interactions AS interactions_30d,
       b.rank AS rank_30d
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id"""


def _rfm_at(as_of: str) -> str:
    return CUSTOMER_RFM_SQL.replace("DATE '2025-07-01'", f"DATE '{as_of}'")


_MONTHS = ("2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01", "2025-07-01")

CUSTOMER_SEGMENT_TRANSITIONS_SQL = "WITH " + ",\n".join(
    f"s{i} AS (SELECT customer_key, segment FROM ({_rfm_at(d)}))" for i, d in enumerate(_MONTHS)) + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT DATE '{_MONTHS[i + 1]}' AS period_end, coalesce(a.segment, 'New') AS from_segment, "
        f"b.segment AS to_segment, count(*) AS customers "
        f"FROM s{i + 1} b LEFT JOIN s{i} a USING (customer_key) GROUP BY ALL" for i in range(len(_MONTHS) - 1))

_DIMS = {
    "dim_customer": (DIM_CUSTOMER_SQL, "customer_key"),
    "dim_date": (DIM_DATE_SQL, "date_key"),
    "dim_product": (DIM_PRODUCT_SQL, "product_key"),
    "dim_territory": (DIM_TERRITORY_SQL, "territory_key"),
    "dim_salesperson": (DIM_SALESPERSON_SQL, "salesperson_key"),
}

RULE_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS dataset, '{k}_not_null' AS rule, count(*) FILTER (WHERE {k} IS NOT NULL) AS passed, "
     f"count(*) FILTER (WHERE {k} IS NULL) AS failed FROM ({q})" for n, (q, k) in _DIMS.items()]
    + [f"SELECT 'fact_order_lines', '{r}', count(*) FILTER (WHERE {cond}), count(*) FILTER (WHERE NOT coalesce({cond}, false)) "
       f"FROM ({FACT_SQL})" for r, cond in (
           ("line_key_not_null", "sales_order_line_key IS NOT NULL"),
           ("grain_not_null", "sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL"),
           ("customer_key_not_null", "customer_key IS NOT NULL"),
           ("product_key_not_null", "product_key IS NOT NULL"))])

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences FROM ({q}) "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for n, (q, k) in {**_DIMS, "fact_order_lines": (FACT_SQL, "sales_order_line_key")}.items())

_REFERENCES = (("order_date_key", "order_date_key", "dim_date"), ("due_date_key", "due_date_key", "dim_date"),
               ("ship_date_key", "ship_date_key", "dim_date"), ("customer_key", "customer_key", "dim_customer"),
               ("product_key", "product_key", "dim_product"), ("territory_key", "territory_key", "dim_territory"),
               ("salesperson_key", "salesperson_key", "dim_salesperson"))

FOREIGN_KEY_AUDIT_SQL = "WITH fact AS (" + FACT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{ref}' AS reference, CAST({col} AS BIGINT) AS orphan_key, count(*) AS fact_rows FROM fact "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {_DIMS[dim][1]} FROM ({_DIMS[dim][0]}) "
    f"WHERE {_DIMS[dim][1]} IS NOT NULL) GROUP BY {col}"
    for ref, col, dim in _REFERENCES)

SNAPSHOT_CHANGE_LOG_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({CLEAN_PRODUCTS_SQL})),
d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS idx FROM (SELECT DISTINCT export_date FROM s)),
r AS (SELECT s.*, d.idx FROM s JOIN d USING (export_date)),
j AS (SELECT coalesce(n.product_id, o.product_id) AS product_id, coalesce(n.idx, o.idx + 1) AS idx,
             n.product_id IS NOT NULL AS is_now, o.product_id IS NOT NULL AS was,
             ({" OR ".join(f"n.{x.strip()} IS DISTINCT FROM o.{x.strip()}" for x in _PRODUCT_TRACKED.split(","))}) AS diff,
             n.modified_date IS DISTINCT FROM o.modified_date AS touch
      FROM r n FULL OUTER JOIN r o ON n.product_id = o.product_id AND n.idx = o.idx + 1)
SELECT j.product_id, d.export_date,
       CASE WHEN NOT was THEN 'inserted' WHEN NOT is_now THEN 'deleted' WHEN diff THEN 'updated'
            WHEN touch THEN 'touched' END AS change_type
FROM j JOIN d USING (idx)
WHERE idx > 1 AND (NOT was OR NOT is_now OR diff OR touch)"""

RECOMMEND_PRODUCTS_SQL = _with_fact(f"""
, dc AS ({DIM_CUSTOMER_SQL}),
op AS (SELECT DISTINCT sales_order_id, product_key FROM fact WHERE product_key IS NOT NULL),
w AS (SELECT a.product_key AS bought, b.product_key AS product_id, count(*) AS weight
      FROM op a JOIN op b ON a.sales_order_id = b.sales_order_id AND a.product_key <> b.product_key GROUP BY ALL),
bt AS (SELECT DISTINCT customer_key AS customer_id, product_key AS bought FROM fact
       WHERE customer_key IS NOT NULL AND product_key IS NOT NULL),
sc AS (SELECT bt.customer_id, w.product_id, sum(w.weight) AS score FROM bt JOIN w USING (bought)
       WHERE NOT EXISTS (SELECT 1 FROM bt b2 WHERE b2.customer_id = bt.customer_id AND b2.bought = w.product_id)
       GROUP BY ALL HAVING sum(w.weight) > 0),
pe AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER)
              AS position, product_id, 'personal' AS source, CAST(score AS BIGINT) AS score
       FROM sc WHERE customer_id IN (SELECT customer_key FROM dc)),
tr AS (SELECT product_id, total_interactions FROM ({TRENDING_PRODUCTS_SQL}) WHERE window_days = 30
       ORDER BY rank, product_id LIMIT 10),
tl AS (SELECT CAST(row_number() OVER (ORDER BY total_interactions DESC, product_id) AS INTEGER) AS position,
              product_id, total_interactions FROM tr),
cold AS (SELECT customer_key AS customer_id FROM dc WHERE customer_key NOT IN (SELECT customer_id FROM bt))
SELECT * FROM pe WHERE position <= 10
UNION ALL
SELECT cold.customer_id, tl.position, tl.product_id, 'trending', CAST(tl.total_interactions AS BIGINT)
FROM cold, tl""").replace("\n, dc AS", ",\n dc AS")


def all_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose answer SQL can state exactly."""
    return {
        "clean_orders": CLEAN_ORDERS_SQL,
        "clean_order_lines": CLEAN_ORDER_LINES_SQL,
        "clean_customers": CLEAN_CUSTOMERS_SQL,
        "clean_territories": CLEAN_TERRITORIES_SQL,
        "read_store_records": READ_STORE_RECORDS_SQL,
        "fact_order_lines": FACT_SQL,
        "dim_date": DIM_DATE_SQL,
        "monthly_revenue": MONTHLY_REVENUE_SQL,
        "monthly_territory_sales": MONTHLY_TERRITORY_SALES_SQL,
        "channel_monthly_mix": CHANNEL_MONTHLY_MIX_SQL,
        "top_customers_per_territory": TOP_CUSTOMERS_PER_TERRITORY_SQL,
        "copurchase_pairs": COPURCHASE_PAIRS_SQL,
        "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
        "promotion_impact": PROMOTION_IMPACT_SQL,
        "online_orders": ONLINE_ORDERS_SQL,
        "territory_year_over_year": TERRITORY_YEAR_OVER_YEAR_SQL,
        "new_vs_returning_revenue": NEW_VS_RETURNING_REVENUE_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "salesperson_monthly_rank": SALESPERSON_MONTHLY_RANK_SQL,
        "customer_rfm": CUSTOMER_RFM_SQL,
        "latest_order_revision": LATEST_ORDER_REVISION_SQL,
        "header_amounts_monthly": HEADER_AMOUNTS_MONTHLY_SQL,
        "order_fulfilment_lag": ORDER_FULFILMENT_LAG_SQL,
        "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION_SQL,
        "deduplicate_events": DEDUPLICATE_EVENTS_SQL,
        "late_event_report": LATE_EVENT_REPORT_SQL,
        "interaction_conversion": INTERACTION_CONVERSION_SQL,
        "interaction_features": INTERACTION_FEATURES_SQL,
        "clean_products": CLEAN_PRODUCTS_SQL,
        "product_history": PRODUCT_HISTORY_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "product_popularity": PRODUCT_POPULARITY_SQL,
        "read_person_records": READ_PERSON_RECORDS_SQL,
        "clean_persons": CLEAN_PERSONS_SQL,
        "clean_stores": CLEAN_STORES_SQL,
        "customer_snapshot": CUSTOMER_SNAPSHOT_SQL,
        "customer_history": CUSTOMER_HISTORY_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "customer_value": CUSTOMER_VALUE_SQL,
        "dim_territory": DIM_TERRITORY_SQL,
        "dim_salesperson": DIM_SALESPERSON_SQL,
        "salesperson_performance": SALESPERSON_PERFORMANCE_SQL,
        "category_revenue_trend": CATEGORY_REVENUE_TREND_SQL,
        "territory_aov_trend": TERRITORY_AOV_TREND_SQL,
        "daily_sales_summary": DAILY_SALES_SUMMARY_SQL,
        "price_realization": PRICE_REALIZATION_SQL,
        "top_products": TOP_PRODUCTS_SQL,
        "offer_products": OFFER_PRODUCTS_SQL,
        "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
        "product_as_of": PRODUCT_AS_OF_SQL,
        "sales_at_historical_attributes": SALES_AT_HISTORICAL_ATTRIBUTES_SQL,
        "late_arriving_lines": LATE_ARRIVING_LINES_SQL,
        "clean_reviews": CLEAN_REVIEWS_SQL,
        "review_ratings": REVIEW_RATINGS_SQL,
        "lowest_rated_products": LOWEST_RATED_PRODUCTS_SQL,
        "product_performance": PRODUCT_PERFORMANCE_SQL,
        "cart_item_details": CART_ITEM_DETAILS_SQL,
        "rfm_segment_share": RFM_SEGMENT_SHARE_SQL,
        "trending_products": TRENDING_PRODUCTS_SQL,
        "trending_comparison": TRENDING_COMPARISON_SQL,
        "customer_segment_transitions": CUSTOMER_SEGMENT_TRANSITIONS_SQL,
        "rule_audit": RULE_AUDIT_SQL,
        "primary_key_audit": PRIMARY_KEY_AUDIT_SQL,
        "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
        "snapshot_change_log": SNAPSHOT_CHANGE_LOG_SQL,
        "recommend_products": RECOMMEND_PRODUCTS_SQL,
    }
