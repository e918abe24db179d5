-- Mean and longest gaps between a repeat customer's orders.
WITH {staging},
orders AS (
    SELECT customer_id, invoice_id, min(invoice_date) AS d
    FROM purchases WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY customer_id, invoice_id
),
gaps AS (
    SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM orders
)
SELECT customer_id, count(*) AS orders,
       CAST(max(d) - min(d) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(max(d) - min(d) AS INTEGER) AS span_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
