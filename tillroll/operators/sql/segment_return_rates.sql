-- Gross purchases, returns and return rate per current segment.
WITH {staging}, {customers},
g AS (SELECT customer_id, sum(line_revenue) AS gross FROM purchases GROUP BY 1),
r AS (SELECT customer_id, sum(line_revenue) AS ret, count(*) AS n FROM returns GROUP BY 1),
ids AS (SELECT customer_id FROM g UNION SELECT customer_id FROM r),
c AS (
    SELECT ids.customer_id, coalesce(gross, 0) AS gross, coalesce(ret, 0) AS ret, coalesce(n, 0) AS n, d.segment_label
    FROM ids LEFT JOIN g USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN dim d USING (customer_id)
),
s AS (
    SELECT segment_label, count(*) AS customers, CAST(sum(gross) AS DECIMAL(28,2)) AS gross_revenue,
           CAST(sum(ret) AS DECIMAL(28,2)) AS returns_value, CAST(sum(n) AS BIGINT) AS return_lines
    FROM c GROUP BY 1
)
SELECT *, CASE WHEN gross_revenue = 0 THEN NULL
               WHEN -returns_value >= 0 THEN CAST(CAST((2 * 1000 * CAST(-returns_value * 100 AS HUGEINT) + CAST(gross_revenue * 100 AS HUGEINT))
                    // (2 * CAST(gross_revenue * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(12,1))
               ELSE -CAST(CAST((2 * 1000 * CAST(returns_value * 100 AS HUGEINT) + CAST(gross_revenue * 100 AS HUGEINT))
                    // (2 * CAST(gross_revenue * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(12,1)) END AS return_rate_pct
FROM s
