-- Monthly share of raw lines and value placed by guests.
WITH m AS (
    SELECT CAST(date_trunc('month', invoicedate) AS DATE) AS month_start, count(*) AS lines,
           count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '') AS guest_lines,
           sum(CAST(quantity AS DECIMAL(20,0)) * price) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '') AS guest_value
    FROM order_lines WHERE invoicedate IS NOT NULL GROUP BY 1
)
SELECT month_start, lines, guest_lines,
       CAST(CAST((2 * 1000 * guest_lines + lines) // (2 * lines) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) AS guest_pct,
       CAST(guest_value AS DECIMAL(38,2)) AS guest_value
FROM m
