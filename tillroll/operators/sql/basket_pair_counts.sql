-- Invoices holding each pair of products, for pairs in at least 20 invoices.
WITH {staging},
b AS (SELECT DISTINCT invoice_id, stock_code FROM purchases WHERE invoice_id IS NOT NULL)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.stock_code < y.stock_code
GROUP BY 1, 2 HAVING count(*) >= 20
