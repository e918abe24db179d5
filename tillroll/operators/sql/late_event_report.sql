-- Feed lines first delivered more than 24 hours after their order time.
WITH e AS (
    SELECT event_id, min(arrived_at) AS first_arrived_at, any_value(invoice) AS invoice, any_value(invoicedate) AS invoicedate
    FROM line_events GROUP BY event_id
)
SELECT event_id, invoice, invoicedate, first_arrived_at,
       (epoch_us(first_arrived_at) - epoch_us(invoicedate)) / 3600000000.0 AS delay_hours
FROM e
WHERE invoicedate IS NOT NULL AND epoch_us(first_arrived_at) - epoch_us(invoicedate) > 24 * 3600000000
