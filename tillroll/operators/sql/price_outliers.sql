-- Purchase lines priced above five times or below a fifth of the product's median price.
WITH {staging},
med AS (SELECT stock_code, median(unit_price) AS median_price FROM purchases GROUP BY stock_code)
SELECT p.invoice_id, p.stock_code, p.invoice_ts, p.unit_price, CAST(m.median_price AS DOUBLE) AS median_price,
       CAST(p.unit_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM purchases p JOIN med m USING (stock_code)
WHERE p.unit_price > 5 * m.median_price OR p.unit_price < m.median_price / 5
