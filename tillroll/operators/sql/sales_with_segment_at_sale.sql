-- Sold lines with their customer's segment at the latest month end before the sale, and the current one.
WITH {staging}, {customers}, {snapshots},
sold AS (SELECT *, (SELECT max(s) FROM snaps WHERE s < invoice_date) AS snapshot_date FROM purchases)
SELECT sold.invoice_id, sold.customer_id, sold.stock_code, sold.invoice_date AS date_key, sold.quantity, sold.line_revenue,
       sold.snapshot_date, held.segment_label AS segment_at_sale, dim.segment_label AS segment_now
FROM sold JOIN dim USING (customer_id)
LEFT JOIN held ON held.customer_id = sold.customer_id AND held.s = sold.snapshot_date
