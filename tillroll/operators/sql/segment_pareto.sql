-- Segment shares of customers and revenue with the running revenue share.
WITH {staging}, {customers},
per AS (SELECT segment_label, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue FROM dim GROUP BY 1),
w AS (
    SELECT *, sum(customers) OVER () AS all_c, sum(revenue) OVER () AS all_r,
           sum(revenue) OVER (ORDER BY revenue DESC, segment_label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_r
    FROM per
)
SELECT segment_label, customers, revenue,
       CAST(CAST((2 * 1000 * customers + all_c) // (2 * all_c) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) AS pct_customers,
       CASE WHEN all_r = 0 THEN NULL ELSE CAST(CAST((2 * 1000 * CAST(revenue * 100 AS HUGEINT) + CAST(all_r * 100 AS HUGEINT))
            // (2 * CAST(all_r * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS pct_revenue,
       CASE WHEN all_r = 0 THEN NULL ELSE CAST(CAST((2 * 1000 * CAST(cum_r * 100 AS HUGEINT) + CAST(all_r * 100 AS HUGEINT))
            // (2 * CAST(all_r * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS cum_pct_revenue
FROM w
