-- Returns and cancellations per kind.
WITH {staging}
SELECT is_cancellation, is_return, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS value
FROM returns
GROUP BY is_cancellation, is_return
