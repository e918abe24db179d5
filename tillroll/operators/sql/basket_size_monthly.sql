-- Typical invoice size and value per month.
WITH {staging},
inv AS (
    SELECT invoice_id, min(invoice_date) AS d, count(*) AS lines, sum(quantity) AS units, sum(line_revenue) AS value
    FROM purchases WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY invoice_id
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS invoices,
       avg(CAST(lines AS DOUBLE)) AS avg_lines, avg(CAST(units AS DOUBLE)) AS avg_units,
       avg(CAST(value AS DOUBLE)) AS avg_value, CAST(max(value) AS DECIMAL(28,2)) AS max_value
FROM inv GROUP BY 1
