-- Segment sizes and revenue at every month end from 2009-12 to 2011-11 and at 2011-12-09.
WITH {staging},
snaps AS (
    SELECT CAST(last_day(m) AS DATE) AS s
    FROM (SELECT unnest(generate_series(DATE '2009-12-01', DATE '2011-11-01', INTERVAL 1 MONTH)) AS m)
    UNION ALL SELECT DATE '2011-12-09'
),
agg AS (
    SELECT s, customer_id, max(country) AS primary_country, count(DISTINCT invoice_id) AS total_orders,
           sum(line_revenue) AS total_revenue, CAST(s - max(invoice_date) AS INTEGER) AS recency_days
    FROM purchases JOIN snaps ON invoice_date <= s
    GROUP BY s, customer_id
),
scored AS (
    SELECT *,
           ntile(5) OVER (PARTITION BY s ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r,
           ntile(5) OVER (PARTITION BY s ORDER BY total_orders, customer_id) AS f,
           ntile(5) OVER (PARTITION BY s ORDER BY total_revenue, customer_id) AS m
    FROM agg
),
lab AS (
    SELECT s, total_revenue,
           CASE
               WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
               WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
               WHEN r >= 4 AND f <= 2 THEN 'New Customers'
               WHEN r >= 3 AND f >= 2 AND m >= 3 THEN 'Potential Loyalists'
               WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
               WHEN r <= 2 AND f >= 3 THEN 'Cant Lose Them'
               WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost'
               WHEN r = 3 THEN 'Need Attention'
               ELSE 'Other'
           END AS segment_label
    FROM scored
)
SELECT s AS snapshot_date, segment_label, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
FROM lab GROUP BY 1, 2
