-- The segment summary extract.
WITH {staging}, {customers}
SELECT segment_label,
       count(*) AS customer_count,
       CAST(round(sum(total_revenue), 0) AS DECIMAL(28,0)) AS total_revenue,
       CAST(CAST((2 * CAST(sum(total_revenue) * 100 AS HUGEINT) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(38,0))
            AS DECIMAL(28,0)) AS avg_customer_value,
       CAST(CAST((2 * 10 * sum(total_orders) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1))
            AS avg_orders_per_customer,
       CASE WHEN count(recency_days) = 0 THEN NULL
            WHEN sum(recency_days) >= 0 THEN CAST((2 * sum(recency_days) + count(recency_days)) // (2 * count(recency_days)) AS DECIMAL(20,0))
            ELSE -CAST((2 * -sum(recency_days) + count(recency_days)) // (2 * count(recency_days)) AS DECIMAL(20,0))
       END AS avg_recency_days
FROM dim
GROUP BY segment_label
