-- Products bought in customers' first orders.
WITH {staging},
lines AS (SELECT * FROM purchases WHERE invoice_id IS NOT NULL AND invoice_ts IS NOT NULL),
orders AS (SELECT customer_id, invoice_id, min(invoice_ts) AS ts FROM lines GROUP BY 1, 2),
firsts AS (
    SELECT customer_id, invoice_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, invoice_id) AS rn FROM orders
    ) WHERE rn = 1
)
SELECT l.stock_code, count(DISTINCT l.customer_id) AS first_order_customers,
       CAST(sum(l.quantity) AS BIGINT) AS first_order_units, CAST(sum(l.line_revenue) AS DECIMAL(28,2)) AS first_order_revenue
FROM lines l JOIN firsts f ON l.customer_id = f.customer_id AND l.invoice_id = f.invoice_id
GROUP BY l.stock_code
