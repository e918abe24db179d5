-- Each cancelled line with the latest earlier purchase of the same product by the same customer.
WITH {staging},
c AS (SELECT * FROM returns WHERE is_cancellation AND invoice_ts IS NOT NULL),
m AS (
    SELECT c.invoice_id AS cancel_invoice_id, c.customer_id, c.stock_code, c.invoice_ts AS cancel_ts, c.quantity,
           p.invoice_id AS matched_invoice_id, p.invoice_ts AS matched_ts, p.quantity AS matched_quantity,
           row_number() OVER (PARTITION BY c.rowid ORDER BY p.invoice_ts DESC NULLS LAST, p.invoice_id DESC NULLS LAST, p.quantity DESC NULLS LAST) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid FROM c) c
    LEFT JOIN purchases p ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_ts <= c.invoice_ts
)
SELECT cancel_invoice_id, customer_id, stock_code, cancel_ts, quantity, matched_invoice_id, matched_ts, matched_quantity
FROM m WHERE rn = 1
