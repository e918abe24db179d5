-- Every customer's scores and segment at every month end and at 2011-12-09 (shared prelude, after _staging).
snaps AS (
    SELECT CAST(last_day(m) AS DATE) AS s
    FROM (SELECT unnest(generate_series(DATE '2009-12-01', DATE '2011-11-01', INTERVAL 1 MONTH)) AS m)
    UNION ALL SELECT DATE '2011-12-09'
),
snap_agg AS (
    SELECT s, customer_id, count(DISTINCT invoice_id) AS total_orders,
           sum(line_revenue) AS total_revenue, CAST(s - max(invoice_date) AS INTEGER) AS recency_days
    FROM purchases JOIN snaps ON invoice_date <= s
    GROUP BY s, customer_id
),
snap_scored AS (
    SELECT *,
           CAST(ntile(5) OVER (PARTITION BY s ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r,
           CAST(ntile(5) OVER (PARTITION BY s ORDER BY total_orders, customer_id) AS INTEGER) AS f,
           CAST(ntile(5) OVER (PARTITION BY s ORDER BY total_revenue, customer_id) AS INTEGER) AS m
    FROM snap_agg
),
held AS (
    SELECT s, customer_id, total_revenue, r, f, m,
           (SELECT arg_min(segment_label, rule_no) FROM segment_rules
            WHERE r BETWEEN coalesce(r_min, 1) AND coalesce(r_max, 5)
              AND f BETWEEN coalesce(f_min, 1) AND coalesce(f_max, 5)
              AND m BETWEEN coalesce(m_min, 1) AND coalesce(m_max, 5)) AS segment_label
    FROM snap_scored
)
