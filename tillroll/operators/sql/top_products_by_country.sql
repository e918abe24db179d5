-- Ten best-selling products per line country.
WITH {staging},
per AS (
    SELECT country, stock_code, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM purchases GROUP BY country, stock_code
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code) AS INTEGER) AS product_rank FROM per
)
SELECT country, product_rank, stock_code, revenue, units FROM ranked WHERE product_rank <= 10
