-- Raw rows fit for analysis.
SELECT * FROM order_lines
WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
  AND price > 0
  AND description IS NOT NULL AND trim(description, ' ') <> ''
  AND stockcode IS NOT NULL AND stockcode NOT IN (SELECT code FROM excluded_codes)
