-- The feed loaded once per event with its first arrival.
WITH {feed}
SELECT event_id, first_arrived_at, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM ev
