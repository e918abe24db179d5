-- Customers and revenue per segment.
WITH {staging}, {customers}
SELECT segment_label, count(*) AS customers,
       CAST(round(sum(total_revenue), 0) AS DECIMAL(28,0)) AS segment_revenue,
       CAST((2 * CAST(sum(total_revenue) * 100 AS HUGEINT) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(28,0))
           AS avg_customer_value
FROM dim
GROUP BY segment_label
