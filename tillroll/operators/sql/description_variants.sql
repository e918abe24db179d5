-- Stock codes sold under several descriptions.
WITH per AS (
    SELECT stockcode, description, count(*) AS n FROM order_lines
    WHERE stockcode IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY n DESC, description) AS rn,
           count(*) OVER (PARTITION BY stockcode) AS variants, sum(n) OVER (PARTITION BY stockcode) AS total_rows
    FROM per
)
SELECT stockcode, variants, description AS top_description, n AS top_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM r WHERE rn = 1 AND variants >= 2
