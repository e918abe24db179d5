-- Ten highest-revenue customers per primary country.
WITH {staging}, {customers},
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY primary_country ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS customer_rank
    FROM dim
)
SELECT primary_country, customer_rank, customer_id, total_revenue, total_orders, segment_label
FROM ranked WHERE customer_rank <= 10
