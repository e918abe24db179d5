-- The customer dimension over the raw lines plus each feed event once.
WITH {feed},
combined AS (
    SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM order_lines
    UNION ALL
    SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM ev
),
{staging_combined}, {customers}
SELECT * FROM dim
