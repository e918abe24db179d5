-- Purchases netted against returns per customer.
WITH {staging},
g AS (SELECT customer_id, sum(line_revenue) AS gross FROM purchases GROUP BY customer_id),
r AS (SELECT customer_id, sum(line_revenue) AS ret, count(*) AS n FROM returns GROUP BY customer_id),
ids AS (SELECT customer_id FROM g UNION SELECT customer_id FROM r)
SELECT ids.customer_id,
       CAST(coalesce(gross, 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(ret, 0) AS DECIMAL(28,2)) AS returns_value,
       CAST(coalesce(gross, 0) + coalesce(ret, 0) AS DECIMAL(28,2)) AS net_revenue,
       CAST(coalesce(n, 0) AS BIGINT) AS return_lines
FROM ids LEFT JOIN g USING (customer_id) LEFT JOIN r USING (customer_id)
