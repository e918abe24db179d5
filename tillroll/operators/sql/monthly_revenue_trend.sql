-- Monthly revenue, gaps filled with zeros, with month-over-month change.
WITH {staging},
dated AS (SELECT * FROM purchases WHERE invoice_date IS NOT NULL),
m AS (
    SELECT date_trunc('month', invoice_date) AS ms, sum(line_revenue) AS revenue, count(DISTINCT invoice_id) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM dated GROUP BY 1
),
months AS (
    SELECT unnest(generate_series((SELECT min(ms) FROM m), (SELECT max(ms) FROM m), INTERVAL 1 MONTH)) AS ms
),
f AS (
    SELECT CAST(months.ms AS DATE) AS month_start, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
           coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers
    FROM months LEFT JOIN m USING (ms)
),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month_start) AS prev_revenue FROM f)
SELECT month_start, revenue, orders, customers, prev_revenue,
       CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
            WHEN (revenue - prev_revenue >= 0) = (prev_revenue > 0) THEN
                CAST(CAST((2 * 1000 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) + abs(CAST(prev_revenue * 100 AS HUGEINT)))
                     // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 10 AS DECIMAL(12,1))
            ELSE -CAST(CAST((2 * 1000 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) + abs(CAST(prev_revenue * 100 AS HUGEINT)))
                     // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 10 AS DECIMAL(12,1))
       END AS mom_pct
FROM l
