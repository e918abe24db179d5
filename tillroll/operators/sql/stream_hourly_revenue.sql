-- Hourly feed purchase revenue, each event once.
WITH {feed}
SELECT date_trunc('hour', invoicedate) AS window_start, date_trunc('hour', invoicedate) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM fp WHERE invoicedate IS NOT NULL GROUP BY 1, 2
