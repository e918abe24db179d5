-- Whole-row copies in the raw table.
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, count(*) AS copies
FROM order_lines
GROUP BY ALL
HAVING count(*) >= 2
