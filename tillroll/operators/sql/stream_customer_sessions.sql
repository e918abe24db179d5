-- Feed purchase sessions per customer, split by gaps over 30 minutes.
WITH {feed},
d AS (SELECT * FROM fp WHERE invoicedate IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(invoicedate) OVER (PARTITION BY customer_id ORDER BY invoicedate) IS NULL
                     OR epoch(invoicedate) - epoch(lag(invoicedate) OVER (PARTITION BY customer_id ORDER BY invoicedate)) > 1800
                   THEN 1 ELSE 0 END AS new
    FROM d
),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY invoicedate, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(invoicedate) AS session_start, max(invoicedate) AS session_end, count(*) AS lines,
       count(DISTINCT invoice) AS orders, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM s GROUP BY customer_id, sid
