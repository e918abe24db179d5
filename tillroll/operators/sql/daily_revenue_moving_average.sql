-- Daily revenue over the calendar with a trailing seven-day mean.
WITH {staging},
cal AS (SELECT CAST(unnest(generate_series(DATE '2009-12-01', DATE '2011-12-31', INTERVAL 1 DAY)) AS DATE) AS date_key),
d AS (SELECT invoice_date AS date_key, sum(line_revenue) AS revenue, count(*) AS lines FROM purchases WHERE invoice_date IS NOT NULL GROUP BY 1),
j AS (SELECT date_key, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(lines, 0) AS BIGINT) AS lines FROM cal LEFT JOIN d USING (date_key))
SELECT date_key, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d, lines
FROM j
