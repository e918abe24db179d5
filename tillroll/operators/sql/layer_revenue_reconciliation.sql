-- Lines, units and value per layer.
WITH {staging}
SELECT 'raw' AS layer, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DECIMAL(38,2)) AS value FROM order_lines
UNION ALL SELECT 'staged', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM stg
UNION ALL SELECT 'purchases', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM purchases
UNION ALL SELECT 'returns', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM returns
UNION ALL SELECT 'fact', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM purchases
