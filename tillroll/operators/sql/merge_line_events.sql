-- The raw table with every feed event added once.
WITH {feed}
SELECT CAST(NULL AS BIGINT) AS event_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM order_lines
UNION ALL
SELECT event_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM ev
