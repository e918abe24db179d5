-- Revenue per weekday and hour.
WITH {staging},
per AS (
    SELECT invoice_dayofweek, invoice_hour, count(*) AS lines, count(DISTINCT invoice_id) AS orders,
           CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
    FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT sum(revenue) AS total FROM per)
SELECT invoice_dayofweek, invoice_hour, lines, orders, revenue,
       CASE WHEN total = 0 THEN NULL ELSE
       CAST(CAST((2 * 1000 * CAST(revenue * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
                 // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS share_pct
FROM per, t
