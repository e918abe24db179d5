-- The sales fact.
WITH {staging}
SELECT invoice_id, customer_id, stock_code, invoice_date AS date_key, invoice_ts, quantity, unit_price,
       line_revenue, country
FROM purchases
