-- Customers and revenue in each of the 125 score cells.
WITH {staging}, {customers},
g AS (
    SELECT r, f, m, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_code
    FROM range(1, 6) a(r), range(1, 6) b(f), range(1, 6) c(m)
),
lab AS (
    SELECT rfm_code,
           CASE
               WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
               WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
               WHEN r >= 4 AND f <= 2 THEN 'New Customers'
               WHEN r >= 3 AND f >= 2 AND m >= 3 THEN 'Potential Loyalists'
               WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
               WHEN r <= 2 AND f >= 3 THEN 'Cant Lose Them'
               WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost'
               WHEN r = 3 THEN 'Need Attention'
               ELSE 'Other'
           END AS segment_label
    FROM g
),
c AS (SELECT rfm_code, count(*) AS n, sum(total_revenue) AS rv FROM dim GROUP BY 1)
SELECT lab.rfm_code, lab.segment_label, CAST(coalesce(n, 0) AS BIGINT) AS customers,
       CAST(coalesce(rv, 0) AS DECIMAL(28,2)) AS revenue
FROM lab LEFT JOIN c USING (rfm_code)
