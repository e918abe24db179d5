-- Rows reaching each staging table with their share of the raw rows.
WITH {staging},
counts AS (
    SELECT 'RAW.RAW_TRANSACTIONS' AS table_name, (SELECT count(*) FROM order_lines) AS row_count
    UNION ALL SELECT 'STAGING.STG_TRANSACTIONS', (SELECT count(*) FROM stg)
    UNION ALL SELECT 'STAGING.STG_PURCHASES', (SELECT count(*) FROM purchases)
    UNION ALL SELECT 'STAGING.STG_RETURNS', (SELECT count(*) FROM returns)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN (SELECT count(*) FROM order_lines) = 0 THEN NULL ELSE
       CAST(CAST((2 * 1000 * row_count + (SELECT count(*) FROM order_lines)) // (2 * (SELECT count(*) FROM order_lines)) AS DECIMAL(38,0)) / 10
            AS DECIMAL(5,1)) END AS pct_of_raw
FROM counts
