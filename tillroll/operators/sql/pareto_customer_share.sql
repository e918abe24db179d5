-- Revenue share of the top 1, 5, 10, 20 and 50 percent of customers.
WITH {staging}, {customers},
ranked AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rn FROM dim),
n AS (SELECT count(*) AS n, sum(total_revenue) AS all_revenue FROM dim),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_pct),
k AS (SELECT top_pct, CAST(ceil(n * top_pct / 100.0) AS BIGINT) AS top_customers, all_revenue FROM p, n),
s AS (
    SELECT k.top_pct, k.top_customers, k.all_revenue,
           CAST(coalesce(sum(r.total_revenue), 0) AS DECIMAL(28,2)) AS top_revenue
    FROM k LEFT JOIN ranked r ON r.rn <= k.top_customers
    GROUP BY k.top_pct, k.top_customers, k.all_revenue
)
SELECT CAST(top_pct AS INTEGER) AS top_pct, top_customers, top_revenue,
       CASE WHEN all_revenue = 0 THEN NULL ELSE
       CAST(CAST((2 * 1000 * CAST(top_revenue * 100 AS HUGEINT) + CAST(all_revenue * 100 AS HUGEINT))
                 // (2 * CAST(all_revenue * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS revenue_share_pct
FROM s
