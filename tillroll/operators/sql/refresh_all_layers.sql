-- Row counts of the eight layer tables.
WITH {staging}, {customers}
SELECT 'RAW.RAW_TRANSACTIONS' AS table_name, (SELECT count(*) FROM order_lines) AS row_count
UNION ALL SELECT 'STAGING.STG_TRANSACTIONS', (SELECT count(*) FROM stg)
UNION ALL SELECT 'STAGING.STG_PURCHASES', (SELECT count(*) FROM purchases)
UNION ALL SELECT 'STAGING.STG_RETURNS', (SELECT count(*) FROM returns)
UNION ALL SELECT 'DIM_DATE', 761
UNION ALL SELECT 'DIM_CUSTOMER', (SELECT count(*) FROM dim)
UNION ALL SELECT 'DIM_PRODUCT', (SELECT count(DISTINCT stock_code) FROM purchases)
UNION ALL SELECT 'FACT_SALES', (SELECT count(*) FROM purchases)
