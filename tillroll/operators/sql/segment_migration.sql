-- Customers moving between segments from the 2010-12-09 snapshot to the 2011-12-09 one.
WITH {staging},
snaps AS (SELECT DATE '2010-12-09' AS s UNION ALL SELECT DATE '2011-12-09'),
agg AS (
    SELECT s, customer_id, count(DISTINCT invoice_id) AS total_orders, sum(line_revenue) AS total_revenue,
           CAST(s - max(invoice_date) AS INTEGER) AS recency_days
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
    SELECT s, customer_id,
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
),
a AS (SELECT customer_id, segment_label FROM lab WHERE s = DATE '2010-12-09'),
b AS (SELECT customer_id, segment_label FROM lab WHERE s = DATE '2011-12-09')
SELECT a.segment_label AS from_segment, b.segment_label AS to_segment, count(*) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
GROUP BY 1, 2
