-- Five top products per current segment with their share of segment revenue.
WITH {staging}, {customers},
sales AS (SELECT p.*, d.segment_label FROM purchases p LEFT JOIN dim d USING (customer_id)),
per AS (
    SELECT segment_label, stock_code, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT customer_id) AS customers
    FROM sales GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY segment_label ORDER BY revenue DESC, stock_code) AS INTEGER) AS product_rank,
           sum(revenue) OVER (PARTITION BY segment_label) AS seg
    FROM per
)
SELECT segment_label, product_rank, stock_code, revenue, customers,
       CASE WHEN seg = 0 THEN NULL ELSE CAST(CAST((2 * 1000 * CAST(revenue * 100 AS HUGEINT) + CAST(seg * 100 AS HUGEINT))
            // (2 * CAST(seg * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS share_pct
FROM r WHERE product_rank <= 5
