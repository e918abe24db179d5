-- How each order month's feed revenue became known, by months between order and arrival.
WITH {feed},
parts AS (
    SELECT CAST(date_trunc('month', invoicedate) AS DATE) AS order_month,
           CAST(date_diff('month', date_trunc('month', invoicedate), date_trunc('month', first_arrived_at)) AS INTEGER) AS months_later,
           count(*) AS lines, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
    FROM fp WHERE invoicedate IS NOT NULL GROUP BY 1, 2
),
sums AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_month ORDER BY months_later) AS DECIMAL(28,2)) AS known_revenue,
           CAST(sum(revenue) OVER (PARTITION BY order_month) * 100 AS HUGEINT) AS total
    FROM parts
)
SELECT order_month, months_later, lines, revenue, known_revenue,
       CAST(((2 * CAST(known_revenue * 100 AS HUGEINT) * 10000 + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) AS known_pct
FROM sums
