-- One wide profile row per scored customer.
WITH {staging}, {customers},
ret AS (SELECT customer_id, sum(line_revenue) AS rv FROM returns GROUP BY 1),
pu AS (SELECT customer_id, stock_code, sum(quantity) AS u FROM purchases GROUP BY 1, 2),
fav AS (
    SELECT customer_id, count(*) AS distinct_products FROM pu GROUP BY 1
),
favr AS (
    SELECT customer_id, stock_code AS favourite_stock_code FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY u DESC, stock_code) AS rn FROM pu
    ) WHERE rn = 1
),
lc AS (SELECT customer_id, count(DISTINCT country) AS line_countries FROM purchases GROUP BY 1)
SELECT d.customer_id, d.segment_label, d.total_revenue,
       CAST(coalesce(ret.rv, 0) AS DECIMAL(28,2)) AS returns_value,
       CAST(coalesce(fav.distinct_products, 0) AS BIGINT) AS distinct_products,
       favr.favourite_stock_code,
       CAST(coalesce(lc.line_countries, 0) AS BIGINT) AS line_countries
FROM dim d LEFT JOIN ret USING (customer_id) LEFT JOIN fav USING (customer_id) LEFT JOIN favr USING (customer_id)
LEFT JOIN lc USING (customer_id)
