"""Expected results as SQL (DuckDB dialect) stating what each named report returns.

The statements run over views named after the source tables
(``shop_orders``, ``order_items``, ``customers``, ``order_returns``,
``order_feed``) and are used by the test-suite to check the Spark reports
independently.  Exact money sums use the same decimal image as the library,
so ranks and ties agree.
"""

from __future__ import annotations


def _iso(col: str) -> str:
    """DuckDB expression: ISO text of a raw date text under the date rule, else NULL."""
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN strftime(try_strptime({col}, '%Y-%m-%d'), '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN strftime(try_strptime({col}, '%d/%m/%Y'), '%Y-%m-%d') END)"
    )


def _exact_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38, 10))) AS DOUBLE)"


_CLEAN = f"""
clean_orders AS (
    SELECT order_id, customer_id, {_iso('order_date')} AS order_date, status,
           total_amount, discount_pct, total_amount < 0 AS is_negative_amount
    FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL)
    WHERE customer_id IS NOT NULL
),
clean_items AS (SELECT DISTINCT * FROM order_items WHERE item_id IS NOT NULL),
clean_customers AS (
    SELECT customer_id, {_iso('signup_date')} AS signup_date, country,
           lower(customer_tier) AS customer_tier, email
    FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)
),
clean_returns AS (
    SELECT return_id, order_id, {_iso('return_date')} AS return_date, reason, refund_amount
    FROM (SELECT DISTINCT * FROM order_returns WHERE return_id IS NOT NULL)
),
owc AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct,
           o.is_negative_amount, c.signup_date, c.country, c.customer_tier, c.email
    FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
),
enriched AS (
    SELECT w.*, i.item_id, i.product_id, i.quantity, i.unit_price, i.category,
           w.total_amount * (1 - w.discount_pct / 100) AS net_amount
    FROM owc w JOIN clean_items i ON w.order_id = i.order_id
),
order_grain AS (
    SELECT w.*, w.total_amount * (1 - w.discount_pct / 100) AS net_amount
    FROM owc w WHERE w.order_id IN (SELECT order_id FROM clean_items WHERE order_id IS NOT NULL)
),
flagged AS (
    SELECT r.order_id, r.return_id, r.return_date, r.reason, r.refund_amount,
           e.customer_id, e.country, e.customer_tier, e.category, e.net_amount,
           r.refund_amount > e.net_amount AS refund_exceeds_order
    FROM clean_returns r JOIN enriched e ON r.order_id = e.order_id
)"""


def _with(body: str) -> str:
    return f"WITH {_CLEAN}\n{body}"


ENRICHED_COLUMNS_SQL = (
    "order_id, customer_id, order_date, status, total_amount, discount_pct, is_negative_amount, "
    "signup_date, country, customer_tier, email, item_id, product_id, quantity, unit_price, category, net_amount"
)

REJECTED_ROWS_SQL = "SELECT * FROM shop_orders WHERE order_id IS NULL"

LOAD_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) - count(order_id) AS rejected_rows, count(order_id) AS good_rows, count(*) AS rows_read FROM shop_orders
UNION ALL SELECT 'order_items', count(*) - count(item_id), count(item_id), count(*) FROM order_items
UNION ALL SELECT 'customers', count(*) - count(customer_id), count(customer_id), count(*) FROM customers
UNION ALL SELECT 'order_returns', count(*) - count(return_id), count(return_id), count(*) FROM order_returns
"""
LOAD_TABLES_SQL = f"SELECT table_name, good_rows, rejected_rows FROM ({LOAD_COUNTS_SQL})"
REJECT_REPORT_SQL = f"SELECT table_name, rows_read, rejected_rows FROM ({LOAD_COUNTS_SQL})"

DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM shop_orders"
REQUIRE_KEYS_SQL = "SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"
FLAG_NEGATIVE_AMOUNT_SQL = "SELECT *, total_amount < 0 AS is_negative_amount FROM shop_orders"

NORMALIZE_DATES_SQL = f"""
SELECT raw_date, {_iso('raw_date')} AS iso_date FROM (
    SELECT order_date AS raw_date FROM shop_orders WHERE order_date IS NOT NULL
    UNION SELECT signup_date FROM customers WHERE signup_date IS NOT NULL
    UNION SELECT return_date FROM order_returns WHERE return_date IS NOT NULL)
"""

UNPARSED_DATES_SQL = f"""
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(order_date) AS non_null,
       count(order_date) - count({_iso('order_date')}) AS unparsed FROM shop_orders
UNION ALL SELECT 'customers', 'signup_date', count(signup_date),
       count(signup_date) - count({_iso('signup_date')}) FROM customers
UNION ALL SELECT 'order_returns', 'return_date', count(return_date),
       count(return_date) - count({_iso('return_date')}) FROM order_returns
"""

NORMALIZE_TIER_SQL = (
    "SELECT DISTINCT customer_tier AS raw_tier, lower(customer_tier) AS customer_tier "
    "FROM customers WHERE customer_tier IS NOT NULL"
)

CLEAN_ORDERS_SQL = _with("SELECT * FROM clean_orders")
CLEAN_ORDER_ITEMS_SQL = _with("SELECT * FROM clean_items")
CLEAN_CUSTOMERS_SQL = _with("SELECT * FROM clean_customers")
CLEAN_RETURNS_SQL = _with("SELECT * FROM clean_returns")
CLEAN_TABLES_SQL = _with(
    """SELECT 'shop_orders' AS table_name, count(*) AS clean_rows FROM clean_orders
UNION ALL SELECT 'order_items', count(*) FROM clean_items
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'order_returns', count(*) FROM clean_returns"""
)
REPEATED_ORDER_KEYS_SQL = _with(
    "SELECT order_id, count(*) AS clean_rows FROM clean_orders GROUP BY order_id HAVING count(*) >= 2"
)
REPEATED_CUSTOMER_KEYS_SQL = _with(
    "SELECT customer_id, count(*) AS clean_rows, count(DISTINCT customer_tier) AS tiers "
    "FROM clean_customers GROUP BY customer_id HAVING count(*) >= 2"
)
NET_AMOUNT_SQL = _with(
    "SELECT order_id, total_amount, discount_pct, total_amount * (1 - discount_pct / 100) AS net_amount FROM clean_orders"
)
CALENDAR_KEYS_SQL = _with(
    "SELECT order_id, order_date, substr(order_date, 1, 7) AS year_month, "
    "CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year, "
    "CAST(month(CAST(order_date AS DATE)) AS INTEGER) AS month FROM clean_orders"
)

ORDERS_WITH_CUSTOMERS_SQL = _with("SELECT * FROM owc")
ORPHANED_ITEMS_SQL = _with(
    "SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.unit_price, i.category FROM clean_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)"
)
ENRICHED_ORDERS_SQL = _with(f"SELECT {ENRICHED_COLUMNS_SQL} FROM enriched")
ORDER_GRAIN_ENRICHED_SQL = _with("SELECT * FROM order_grain")

CUSTOMER_LIFETIME_SPEND_SQL = _with(
    f"SELECT country, customer_id, {_exact_sum('net_amount')} AS lifetime_net_spend FROM enriched GROUP BY country, customer_id"
)


def _rank_sql(source: str) -> str:
    return _with(
        f"""SELECT country, customer_id, CAST(s AS DOUBLE) AS lifetime_net_spend,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY s DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (SELECT country, customer_id, sum(CAST(net_amount AS DECIMAL(38, 10))) AS s
      FROM {source} GROUP BY country, customer_id)"""
    )


CUSTOMER_LIFETIME_RANK_SQL = _rank_sql("enriched")
CUSTOMER_RANK_BY_ORDER_SQL = _rank_sql("order_grain")
TOP_SPENDERS_BY_COUNTRY_SQL = (
    "SELECT * FROM (" + CUSTOMER_LIFETIME_RANK_SQL + ") WHERE spend_rank <= 10"
)


def _rolling_sql(source: str, columns: str) -> str:
    return _with(
        f"""SELECT {columns}, r.cnt AS rolling_7d_order_count
FROM (SELECT *, datediff('day', DATE '1970-01-01', CAST(order_date AS DATE)) AS d FROM {source}) e
JOIN (
    SELECT a.customer_id, a.d, CAST(sum(b.n) AS BIGINT) AS cnt
    FROM (SELECT customer_id, datediff('day', DATE '1970-01-01', CAST(order_date AS DATE)) AS d, count(*) AS n
          FROM {source} GROUP BY ALL) a
    JOIN (SELECT customer_id, datediff('day', DATE '1970-01-01', CAST(order_date AS DATE)) AS d, count(*) AS n
          FROM {source} GROUP BY ALL) b
      ON a.customer_id = b.customer_id
     AND ((a.d IS NULL AND b.d IS NULL) OR (b.d BETWEEN a.d - 7 AND a.d))
    GROUP BY a.customer_id, a.d
) r ON e.customer_id = r.customer_id AND e.d IS NOT DISTINCT FROM r.d"""
    )


ROLLING_ORDER_COUNTS_SQL = _rolling_sql(
    "enriched", ", ".join(f"e.{c.strip()}" for c in ENRICHED_COLUMNS_SQL.split(","))
)
ROLLING_COUNTS_BY_ORDER_SQL = _rolling_sql("order_grain", "e.order_id, e.customer_id, e.order_date")

MONTHLY_CATEGORY_REVENUE_SQL = _with(
    f"SELECT substr(order_date, 1, 7) AS year_month, category, {_exact_sum('net_amount')} AS category_revenue "
    "FROM enriched GROUP BY ALL"
)
CATEGORY_REVENUE_SHARE_SQL = _with(
    """SELECT year_month, category, CAST(rev AS DOUBLE) AS category_revenue,
       round(CAST(rev AS DOUBLE) / CAST(NULLIF(sum(rev) OVER (PARTITION BY year_month), 0) AS DOUBLE) * 100, 2)
           AS revenue_share_pct
FROM (SELECT substr(order_date, 1, 7) AS year_month, category,
             sum(CAST(net_amount AS DECIMAL(38, 10))) AS rev FROM enriched GROUP BY ALL)"""
)

RETURNS_WITH_ORDERS_SQL = _with(
    "SELECT order_id, return_id, return_date, reason, refund_amount, customer_id, country, customer_tier, "
    "category, net_amount FROM flagged"
)
REFUND_EXCEEDS_ORDER_SQL = _with("SELECT * FROM flagged")
RETURN_STATS_SQL = _with(
    "SELECT category, customer_tier, count(*) AS return_count, "
    "avg(CAST(refund_exceeds_order AS INTEGER)) AS pct_exceeds_order FROM flagged GROUP BY ALL"
)
RETURN_ANALYSIS_SQL = RETURN_STATS_SQL
CUSTOMER_REFUND_TOTALS_SQL = _with(
    f"SELECT customer_id, {_exact_sum('refund_amount')} AS total_refund_amount FROM flagged GROUP BY customer_id"
)
TOP_REFUND_CUSTOMERS_SQL = _with(
    """SELECT customer_id, CAST(t AS DOUBLE) AS total_refund_amount FROM (
    SELECT customer_id, sum(CAST(refund_amount AS DECIMAL(38, 10))) AS t FROM flagged GROUP BY customer_id)
ORDER BY t DESC NULLS LAST, customer_id LIMIT 10"""
)
TOP_REFUNDS_BY_ORDER_SQL = _with(
    """SELECT customer_id, CAST(t AS DOUBLE) AS total_refund_amount FROM (
    SELECT g.customer_id, sum(CAST(r.refund_amount AS DECIMAL(38, 10))) AS t
    FROM clean_returns r JOIN order_grain g ON r.order_id = g.order_id GROUP BY g.customer_id)
ORDER BY t DESC NULLS LAST, customer_id LIMIT 10"""
)
RETURN_RATE_SQL = _with(
    """SELECT category, customer_tier, count(*) AS orders, count(r) AS returned_orders,
       count(r) / count(*) AS return_rate
FROM (SELECT DISTINCT order_id, category, customer_tier FROM enriched) t
LEFT JOIN (SELECT DISTINCT order_id, 1 AS r FROM clean_returns WHERE order_id IS NOT NULL) x USING (order_id)
GROUP BY category, customer_tier"""
)
UNMATCHED_RETURNS_SQL = _with(
    "SELECT * FROM clean_returns r WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.order_id = r.order_id)"
)
RUN_SUMMARY_SQL = _with(
    """SELECT 'orphaned_items' AS metric, count(*) AS value FROM clean_items i
    WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'return_stat_rows', count(*) FROM (SELECT DISTINCT category, customer_tier FROM flagged)"""
)

QUALITY_GATE_FAIL_SQL = _with(
    "SELECT 'customer_id_not_null' AS rule, 'fail' AS severity, count(*) FILTER (WHERE customer_id IS NULL) AS violations, "
    "count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM enriched"
)
QUALITY_GATE_WARN_SQL = _with(
    "SELECT 'net_amount_not_negative' AS rule, 'warn' AS severity, count(*) FILTER (WHERE net_amount < 0) AS violations, "
    "count(*) FILTER (WHERE net_amount < 0) = 0 AS passed FROM enriched"
)
QUALITY_GATE_STRICT_SQL = QUALITY_GATE_WARN_SQL.replace("'warn' AS severity", "'fail' AS severity")

ENRICHED_WITH_PARTITIONS_SQL = _with(
    f"SELECT {ENRICHED_COLUMNS_SQL}, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year, "
    "CAST(month(CAST(order_date AS DATE)) AS INTEGER) AS month FROM enriched"
)
PARQUET_PARTITIONED_SINK_SQL = ENRICHED_WITH_PARTITIONS_SQL
ENRICHED_PARTITION_READ_SQL = (
    "SELECT * FROM (" + ENRICHED_WITH_PARTITIONS_SQL + ") WHERE year = 2023 AND month = 11"
)
PARTITION_ROW_COUNTS_SQL = (
    "SELECT year, month, count(*) AS rows FROM (" + ENRICHED_WITH_PARTITIONS_SQL + ") GROUP BY year, month"
)
CSV_SUMMARY_SINK_SQL = TOP_REFUND_CUSTOMERS_SQL
ORPHAN_SINK_SQL = ORPHANED_ITEMS_SQL

COMMERCE_BATCH_JOB_SQL = _with(
    """SELECT 'rejected_shop_orders' AS metric, (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS value
UNION ALL SELECT 'rejected_order_items', (SELECT count(*) FROM order_items WHERE item_id IS NULL)
UNION ALL SELECT 'rejected_customers', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
UNION ALL SELECT 'rejected_order_returns', (SELECT count(*) FROM order_returns WHERE return_id IS NULL)
UNION ALL SELECT 'enriched_rows', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'orphaned_items', (SELECT count(*) FROM clean_items i
    WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'return_stat_rows', (SELECT count(*) FROM (SELECT DISTINCT category, customer_tier FROM flagged))
UNION ALL SELECT 'negative_net_rows', (SELECT count(*) FROM enriched WHERE net_amount < 0)
UNION ALL SELECT 'top_refund_rows', (SELECT least(count(DISTINCT customer_id), 10) FROM flagged)"""
)

# --- landed order feed ------------------------------------------------------

_FIELD = "regexp_replace(f, '^\"(.*)\"$', '\\1')"
_NUM = "-?[0-9]+(\\.[0-9]+)?"

_FEED = f"""
parsed AS (
    SELECT file_name, arrived_at, line_number, line, len(fs) AS field_count,
           fs[1] AS order_id, fs[2] AS customer_id, fs[3] AS order_date, fs[4] AS status,
           fs[5] AS amount_text, fs[6] AS discount_text
    FROM (
        SELECT *, list_transform(
                      regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"?)*)', 1),
                      lambda f: nullif({_FIELD}, '')) AS fs
        FROM order_feed WHERE line_number > 1)
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '{_NUM}') THEN CAST(amount_text AS DOUBLE) END AS total_amount,
           CASE WHEN regexp_full_match(discount_text, '{_NUM}') THEN CAST(discount_text AS DOUBLE) END AS discount_pct,
           list_filter([
               CASE WHEN amount_text IS NOT NULL AND NOT regexp_full_match(amount_text, '{_NUM}') THEN 'total_amount' END,
               CASE WHEN discount_text IS NOT NULL AND NOT regexp_full_match(discount_text, '{_NUM}') THEN 'discount_pct' END
           ], lambda x: x IS NOT NULL) AS failed_columns
    FROM parsed
),
verdict AS (
    SELECT *, (field_count <> 6 OR order_id IS NULL OR len(failed_columns) > 0) AS quarantined FROM typed
),
feed_versions AS (
    SELECT * FROM verdict WHERE NOT quarantined AND customer_id IS NOT NULL
),
feed_latest AS (
    SELECT order_id, customer_id, {_iso('order_date')} AS order_date, status, total_amount, discount_pct,
           total_amount < 0 AS is_negative_amount, arrived_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                   ORDER BY arrived_at DESC, line_number DESC, file_name DESC) AS rn FROM feed_versions)
    WHERE rn = 1
)"""


def _with_feed(body: str, clean: bool = False) -> str:
    return f"WITH {_CLEAN + ',' if clean else ''}{_FEED}\n{body}"


CSV_TYPED_SCAN_SQL = _with_feed(
    "SELECT file_name, line_number, order_id, customer_id, order_date, status, total_amount, discount_pct FROM typed"
)
CAST_QUARANTINE_SQL = _with_feed(
    "SELECT file_name, line_number, line, field_count, failed_columns FROM verdict WHERE quarantined"
)
FEED_FILE_AUDIT_SQL = _with_feed(
    """SELECT f.file_name, f.arrived_at, coalesce(v.data_lines, 0) AS data_lines,
       coalesce(v.quarantined_lines, 0) AS quarantined_lines, coalesce(v.accepted_lines, 0) AS accepted_lines,
       coalesce(f.header_ok, false) AS header_ok
FROM (SELECT file_name, max(arrived_at) AS arrived_at,
             bool_or(CASE WHEN line_number = 1
                 THEN line = 'order_id,customer_id,order_date,status,total_amount,discount_pct' END) AS header_ok
      FROM order_feed GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE quarantined) AS quarantined_lines,
                  count(*) FILTER (WHERE NOT quarantined) AS accepted_lines FROM verdict GROUP BY file_name) v
USING (file_name)"""
)
FEED_LATEST_ORDERS_SQL = _with_feed("SELECT * FROM feed_latest")
ORDER_FEED_BATCH_INGEST_SQL = _with_feed(
    f"""SELECT order_id, customer_id, {_iso('order_date')} AS order_date, status, total_amount, discount_pct,
       total_amount < 0 AS is_negative_amount
FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct
      FROM verdict WHERE NOT quarantined)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"""
)
ORDER_FEED_UPSERT_SQL = _with_feed(
    """SELECT * FROM clean_orders WHERE order_id NOT IN (SELECT order_id FROM feed_latest)
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, is_negative_amount FROM feed_latest""",
    clean=True,
)
ENRICHED_PARTITION_REFRESH_SQL = _with_feed(
    f"""upserted AS (
    SELECT * FROM clean_orders WHERE order_id NOT IN (SELECT order_id FROM feed_latest)
    UNION ALL
    SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, is_negative_amount FROM feed_latest
),
new_enriched AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct,
           o.is_negative_amount, c.signup_date, c.country, c.customer_tier, c.email,
           i.item_id, i.product_id, i.quantity, i.unit_price, i.category,
           o.total_amount * (1 - o.discount_pct / 100) AS net_amount
    FROM upserted o JOIN clean_customers c ON o.customer_id = c.customer_id
    JOIN clean_items i ON o.order_id = i.order_id
)
SELECT *, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(order_date AS DATE)) AS INTEGER) AS month FROM new_enriched""",
    clean=True,
).replace("\nupserted AS (", ",\nupserted AS (", 1)

ORDER_CHANGE_FEED_SQL = _with_feed(
    """, before AS (SELECT order_id, {'a': customer_id, 'b': order_date, 'c': status, 'd': total_amount, 'e': discount_pct} AS r
    FROM clean_orders),
compared AS (
    SELECT l.*, count(b.r) AS n, list_filter([
        CASE WHEN count(b.r) = 0 OR bool_or(b.r.a IS DISTINCT FROM l.customer_id) THEN 'customer_id' END,
        CASE WHEN count(b.r) = 0 OR bool_or(b.r.b IS DISTINCT FROM l.order_date) THEN 'order_date' END,
        CASE WHEN count(b.r) = 0 OR bool_or(b.r.c IS DISTINCT FROM l.status) THEN 'status' END,
        CASE WHEN count(b.r) = 0 OR bool_or(b.r.d IS DISTINCT FROM l.total_amount) THEN 'total_amount' END,
        CASE WHEN count(b.r) = 0 OR bool_or(b.r.e IS DISTINCT FROM l.discount_pct) THEN 'discount_pct' END
    ], lambda c: c IS NOT NULL) AS changed_columns
    FROM feed_latest l LEFT JOIN before b ON b.order_id = l.order_id GROUP BY ALL
)
SELECT order_id, CASE WHEN n = 0 THEN 'insert' ELSE 'update' END AS change, changed_columns,
       customer_id, order_date, status, total_amount, discount_pct
FROM compared WHERE len(changed_columns) > 0""",
    clean=True,
)

FEED_ARRIVAL_LAG_SQL = _with_feed(
    f"""SELECT year_month, count(*) AS versions,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 4) AS lag_0_4, count(*) FILTER (WHERE lag BETWEEN 5 AND 19) AS lag_5_19,
       count(*) FILTER (WHERE lag >= 20) AS lag_20_plus, count(*) FILTER (WHERE lag < 0) AS before_order,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT substr({_iso('order_date')}, 1, 7) AS year_month,
             CAST(floor(epoch(arrived_at) / 86400) AS BIGINT)
             - datediff('day', DATE '1970-01-01', CAST({_iso('order_date')} AS DATE)) AS lag
      FROM feed_versions)
GROUP BY year_month"""
)

STREAM_MONTHLY_ORDER_TOTALS_SQL = _with_feed(
    f"""SELECT substr(order_date, 1, 7) AS year_month, count(*) AS orders,
       {_exact_sum('total_amount * (1 - discount_pct / 100)')} AS net_total
FROM feed_latest GROUP BY ALL"""
)
STREAM_ROLLING_ORDER_COUNTS_SQL = _with_feed(
    """SELECT a.order_id, a.customer_id, a.order_date, count(*) AS rolling_7d_order_count
FROM feed_latest a JOIN feed_latest b ON a.customer_id = b.customer_id
 AND ((a.order_date IS NULL AND b.order_date IS NULL)
      OR (CAST(b.order_date AS DATE) BETWEEN CAST(a.order_date AS DATE) - 7 AND CAST(a.order_date AS DATE)))
GROUP BY a.order_id, a.customer_id, a.order_date"""
)
ORDER_FEED_STREAM_INGEST_SQL = ORDER_FEED_BATCH_INGEST_SQL
STREAM_ORDER_UPSERT_SQL = ORDER_FEED_UPSERT_SQL

CUSTOMER_TIER_CONFLICTS_SQL = _with(
    """SELECT customer_id, coalesce(list_sort(list(DISTINCT customer_tier) FILTER (customer_tier IS NOT NULL)), []) AS tiers,
       coalesce(list_sort(list(DISTINCT signup_date) FILTER (signup_date IS NOT NULL)), []) AS signup_dates,
       coalesce(list_sort(list(DISTINCT country) FILTER (country IS NOT NULL)), []) AS countries
FROM clean_customers GROUP BY customer_id
HAVING greatest(count(DISTINCT customer_tier), count(DISTINCT signup_date), count(DISTINCT country)) > 1""",
)

RETURNS_AFTER_WINDOW_SQL = _with(
    """SELECT reason, count(lag) AS dated_returns, count(*) FILTER (lag > 180) AS late_returns,
       count(*) FILTER (lag < 0) AS early_returns, min(lag) AS shortest_lag, max(lag) AS longest_lag
FROM (SELECT reason, CAST(return_date AS DATE) - CAST(
          (SELECT min(order_date) FROM clean_orders o WHERE o.order_id = r.order_id) AS DATE) AS lag
      FROM clean_returns r)
GROUP BY reason""",
)

CUSTOMER_RETENTION_SQL = _with(
    """, active AS (
    SELECT DISTINCT customer_id, date_trunc('month', CAST(order_date AS DATE)) AS m FROM clean_orders WHERE order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(m) AS first_month FROM active GROUP BY customer_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM cohorts GROUP BY first_month)
SELECT strftime(first_month, '%Y-%m') AS cohort_month, datediff('month', first_month, m) AS months_since,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, m, cohort_size""",
)

PRODUCT_NET_REVENUE_SQL = _with(
    """, lines AS (
    SELECT order_id, product_id, CASE WHEN quantity * unit_price > 0 THEN quantity * unit_price ELSE 0 END AS v FROM clean_items
),
parts AS (
    SELECT order_id, product_id, CASE WHEN sum(v) OVER o > 0 THEN v / sum(v) OVER o ELSE 1 / count(*) OVER o END AS part
    FROM lines WINDOW o AS (PARTITION BY order_id)
)
SELECT product_id, count(DISTINCT order_id) AS orders, sum(net_amount * part) AS net_revenue
FROM parts JOIN (SELECT order_id, net_amount FROM order_grain) USING (order_id) GROUP BY product_id""",
)

REVENUE_SUBTOTALS_SQL = _with(
    """, lines AS (
    SELECT order_id, category, CASE WHEN quantity * unit_price > 0 THEN quantity * unit_price ELSE 0 END AS v FROM clean_items
),
parts AS (
    SELECT order_id, category, CASE WHEN sum(v) OVER o > 0 THEN v / sum(v) OVER o ELSE 1 / count(*) OVER o END AS part
    FROM lines WINDOW o AS (PARTITION BY order_id)
)
SELECT country, customer_tier, category, grouping(country) = 0 AS by_country, grouping(customer_tier) = 0 AS by_tier,
       grouping(category) = 0 AS by_category, count(DISTINCT order_id) AS orders, sum(net_amount * part) AS net_revenue
FROM parts JOIN order_grain USING (order_id) GROUP BY CUBE (country, customer_tier, category)""",
)

FREQUENT_PRODUCT_PAIRS_SQL = _with(
    """, baskets AS (
    SELECT DISTINCT order_id, product_id FROM clean_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM clean_orders)
),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, x.n AS orders_a, y.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n * y.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.n, y.n HAVING count(*) >= 5""",
)

ORDER_LINE_BALANCE_SQL = _with(
    """, fates AS (
    SELECT quantity * unit_price AS v,
           CASE WHEN item_id IS NULL THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY order_id, item_id, product_id, quantity, unit_price, category) > 1
                    THEN 'duplicate'
                WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'orphaned'
                WHEN order_id NOT IN (SELECT order_id FROM owc) THEN 'unknown_customer'
                ELSE 'enriched' END AS fate
    FROM order_items
)
SELECT fate, count(f.fate) AS lines, CAST(sum(CAST(v AS DECIMAL(38, 10))) AS DOUBLE) AS line_value
FROM (VALUES ('rejected'), ('duplicate'), ('orphaned'), ('unknown_customer'), ('enriched')) n(fate)
LEFT JOIN fates f USING (fate) GROUP BY fate""",
)

_NETS_AND_REFUNDS = """, nets AS (
    SELECT order_id, max(round(CAST(total_amount AS DECIMAL(20, 6)) * (100 - CAST(discount_pct AS DECIMAL(12, 6)))
                               * CAST(0.01 AS DECIMAL(2, 2)), 2)) AS net
    FROM clean_orders GROUP BY order_id
),
refunds AS (
    SELECT order_id, count(DISTINCT return_id) AS returns, sum(CAST(refund_amount AS DECIMAL(18, 6))) AS refund
    FROM (SELECT DISTINCT order_id, return_id, refund_amount FROM clean_returns WHERE refund_amount IS NOT NULL)
    GROUP BY order_id
)"""
OVER_REFUNDED_ORDERS_SQL = _with(
    f"""{_NETS_AND_REFUNDS}
SELECT order_id, returns, CAST(refund AS DOUBLE) AS refund_total, CAST(net AS DOUBLE) AS net_amount
FROM refunds JOIN nets USING (order_id) WHERE refund > net""",
)

CUSTOMER_PROFILE_SQL = _with(
    f"""{_NETS_AND_REFUNDS},
ids AS (SELECT customer_id FROM clean_customers UNION SELECT customer_id FROM clean_orders),
known AS (SELECT customer_id, min(country) AS country, min(customer_tier) AS customer_tier FROM clean_customers GROUP BY ALL),
dates AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order FROM clean_orders GROUP BY ALL),
bought AS (
    SELECT o.customer_id, count(*) AS orders, CAST(sum(net) AS DOUBLE) AS net_spend, CAST(sum(refund) AS DOUBLE) AS refund_total,
           count(*) FILTER (o.order_id IN (SELECT order_id FROM clean_returns WHERE order_id IS NOT NULL)) AS returned_orders
    FROM (SELECT DISTINCT customer_id, order_id FROM clean_orders) o
    JOIN nets USING (order_id) LEFT JOIN refunds USING (order_id) GROUP BY o.customer_id
)
SELECT customer_id, country, customer_tier, coalesce(orders, 0) AS orders, first_order, last_order, net_spend,
       coalesce(returned_orders, 0) AS returned_orders, refund_total
FROM ids LEFT JOIN known USING (customer_id) LEFT JOIN dates USING (customer_id) LEFT JOIN bought USING (customer_id)""",
)

SUSPECTED_DOUBLE_ORDERS_SQL = _with(
    """, totals AS (
    SELECT order_id, product_id, sum(quantity) AS quantity, count(*) FILTER (product_id IS NULL OR quantity IS NULL) AS unknown
    FROM clean_items WHERE order_id IS NOT NULL GROUP BY ALL
),
baskets AS (
    SELECT order_id, string_agg(product_id || ':' || quantity, '|' ORDER BY product_id) AS basket
    FROM totals GROUP BY order_id HAVING sum(unknown) = 0
),
placed AS (
    SELECT DISTINCT order_id, customer_id, basket, CAST(order_date AS DATE) AS day
    FROM clean_orders JOIN baskets USING (order_id) WHERE order_date IS NOT NULL
)
SELECT a.customer_id, a.order_id AS order_a, b.order_id AS order_b, CAST(min(abs(a.day - b.day)) AS INTEGER) AS days_apart
FROM placed a JOIN placed b ON a.customer_id = b.customer_id AND a.basket = b.basket AND a.order_id < b.order_id
WHERE abs(a.day - b.day) <= 1 GROUP BY ALL""",
)

ORDER_VERSION_HISTORY_SQL = _with_feed(
    f""", landed AS (
    SELECT order_id, customer_id, {_iso('order_date')} AS order_date, status, total_amount, discount_pct, arrived_at
    FROM feed_versions
    QUALIFY row_number() OVER (PARTITION BY order_id, arrived_at ORDER BY line_number DESC, file_name DESC) = 1
),
states AS (
    SELECT * FROM landed
    WINDOW o AS (PARTITION BY order_id ORDER BY arrived_at)
    QUALIFY row_number() OVER o = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER o OR order_date IS DISTINCT FROM lag(order_date) OVER o
         OR status IS DISTINCT FROM lag(status) OVER o OR total_amount IS DISTINCT FROM lag(total_amount) OVER o
         OR discount_pct IS DISTINCT FROM lag(discount_pct) OVER o
)
SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, arrived_at AS valid_from,
       lead(arrived_at) OVER o AS valid_to, lead(arrived_at) OVER o IS NULL AS is_current
FROM states WINDOW o AS (PARTITION BY order_id ORDER BY arrived_at)""",
)

RETURN_ORDER_STATES_SQL = _with_feed(
    """, returned AS (SELECT row_number() OVER () AS n, * FROM clean_returns),
states AS (
    SELECT r.n, v.* EXCLUDE (order_id) FROM returned r
    JOIN feed_versions v ON v.order_id = r.order_id
     AND CAST(CAST(v.arrived_at AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) <= r.return_date
    QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY v.arrived_at DESC, v.line_number DESC, v.file_name DESC) = 1
)
SELECT r.return_id, r.order_id, r.return_date, r.refund_amount, s.status, s.total_amount, s.discount_pct, s.arrived_at
FROM returned r LEFT JOIN states s USING (n)""",
    clean=True,
)

STREAM_DAILY_SALES_CLOSE_SQL = _with_feed(
    f""", dated AS (
    SELECT v.* EXCLUDE (order_date), {_iso('order_date')} AS order_date, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS landed
    FROM feed_versions v
),
judged AS (SELECT *, coalesce(landed - CAST(order_date AS DATE) >= 20, true) AS late FROM dated),
latest AS (
    SELECT * FROM judged WHERE NOT late QUALIFY row_number() OVER (
        PARTITION BY order_date, order_id ORDER BY arrived_at DESC, line_number DESC, file_name DESC) = 1
),
booked AS (
    SELECT order_date, count(*) AS orders, {_exact_sum('total_amount * (1 - discount_pct / 100)')} AS net_total
    FROM latest GROUP BY order_date
),
lates AS (SELECT order_date, count(*) AS late_versions FROM judged WHERE late GROUP BY order_date),
dates AS (SELECT DISTINCT order_date FROM judged)
SELECT d.order_date, coalesce(b.orders, 0) AS orders, b.net_total, coalesce(l.late_versions, 0) AS late_versions
FROM dates d LEFT JOIN booked b USING (order_date) LEFT JOIN lates l ON l.order_date IS NOT DISTINCT FROM d.order_date
WHERE d.order_date IS NULL
   OR CAST(d.order_date AS DATE) + 20 <= (SELECT max(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)) FROM order_feed)"""
)
