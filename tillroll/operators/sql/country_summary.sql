-- Customers, revenue, revenue share and mean value per primary country.
WITH {staging}, {customers},
per AS (
    SELECT primary_country, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
    FROM dim GROUP BY primary_country
),
tot AS (SELECT sum(revenue) AS all_revenue FROM per)
SELECT primary_country, customers, revenue,
       CASE WHEN all_revenue = 0 THEN NULL ELSE
       CAST(CAST((2 * 1000 * CAST(revenue * 100 AS HUGEINT) + CAST(all_revenue * 100 AS HUGEINT))
                 // (2 * CAST(all_revenue * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS pct_revenue,
       CAST((2 * CAST(revenue * 100 AS HUGEINT) + 100 * customers) // (200 * customers) AS DECIMAL(28,0))
           AS avg_customer_value
FROM per, tot
