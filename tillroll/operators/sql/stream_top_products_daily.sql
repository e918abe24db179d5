-- Five best-selling feed products of each order day.
WITH {feed},
p AS (
    SELECT CAST(invoicedate AS DATE) AS order_date, stockcode, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM fp WHERE invoicedate IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, stockcode) AS INTEGER) AS product_rank FROM p)
SELECT order_date, product_rank, stockcode, revenue, units FROM r WHERE product_rank <= 5
