-- Feed rows: one per event id with its earliest arrival, and the feed purchases (shared prelude).
ev AS (
    SELECT event_id, min(arrived_at) AS first_arrived_at,
           any_value(invoice) AS invoice, any_value(stockcode) AS stockcode, any_value(description) AS description,
           any_value(quantity) AS quantity, any_value(invoicedate) AS invoicedate, any_value(price) AS price,
           any_value(customer_id) AS customer_id, any_value(country) AS country
    FROM line_events GROUP BY event_id
),
fp AS (
    SELECT *, CAST(round(CAST(quantity AS DECIMAL(20,0)) * price, 2) AS DECIMAL(18,2)) AS revenue
    FROM ev
    WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
      AND price > 0
      AND description IS NOT NULL AND trim(description, ' ') <> ''
      AND stockcode IS NOT NULL AND stockcode NOT IN (SELECT code FROM excluded_codes)
      AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0
)
