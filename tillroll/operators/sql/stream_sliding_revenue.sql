-- Trailing 24-hour feed purchase revenue for every whole hour.
WITH {feed},
h AS (SELECT date_trunc('hour', invoicedate) AS h, count(*) AS n, sum(revenue) AS r FROM fp WHERE invoicedate IS NOT NULL GROUP BY 1),
w AS (SELECT h - k * INTERVAL 1 HOUR AS window_start, n, r FROM h, range(0, 24) t(k))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(r) AS DECIMAL(28,2)) AS revenue
FROM w GROUP BY window_start
