-- Cancellations of the feed with the latest purchase of the product by the customer up to 90 days before.
WITH ev AS (
    SELECT event_id, min(arrived_at) AS arrived, any_value(invoice) AS invoice, any_value(stockcode) AS stockcode,
           any_value(quantity) AS quantity, any_value(invoicedate) AS ts, any_value(customer_id) AS customer_id,
           any_value(price) AS price, any_value(description) AS description
    FROM line_events GROUP BY event_id
),
ok AS (
    SELECT *, coalesce(starts_with(invoice, 'C'), false) AS cancelled FROM ev
    WHERE trim(customer_id, ' ') <> '' AND price > 0 AND trim(description, ' ') <> ''
      AND stockcode NOT IN (SELECT code FROM excluded_codes) AND arrived <= ts + INTERVAL 10 DAY
)
SELECT c.event_id, c.customer_id, c.stockcode AS stock_code, c.ts AS cancel_ts, c.quantity,
       p.event_id AS matched_event_id, p.ts AS matched_ts, p.quantity AS matched_quantity
FROM ok c LEFT JOIN ok p
  ON p.customer_id = c.customer_id AND p.stockcode = c.stockcode AND NOT p.cancelled AND p.quantity > 0
 AND p.ts BETWEEN c.ts - INTERVAL 90 DAY AND c.ts
WHERE c.cancelled
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.ts DESC NULLS LAST, p.event_id DESC) = 1
