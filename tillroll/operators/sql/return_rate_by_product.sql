-- Units returned against units sold per product.
WITH {staging},
s AS (SELECT stock_code, sum(quantity) AS sold FROM purchases GROUP BY 1),
r AS (SELECT stock_code, -sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END) AS ret, count(*) AS n FROM returns GROUP BY 1),
ids AS (SELECT stock_code FROM s UNION SELECT stock_code FROM r),
j AS (
    SELECT ids.stock_code, CAST(coalesce(sold, 0) AS BIGINT) AS sold_units, CAST(coalesce(ret, 0) AS BIGINT) AS returned_units,
           CAST(coalesce(n, 0) AS BIGINT) AS return_lines
    FROM ids LEFT JOIN s USING (stock_code) LEFT JOIN r USING (stock_code)
)
SELECT *, CASE WHEN sold_units = 0 THEN NULL ELSE
       CAST(CAST((2 * 1000 * returned_units + sold_units) // (2 * sold_units) AS DECIMAL(38,0)) / 10 AS DECIMAL(12,1)) END
       AS return_rate_pct
FROM j
