-- Rows and columns of the three dashboard extracts.
WITH {staging}, {customers}
SELECT 'dim_customer' AS dataset, (SELECT count(*) FROM dim) AS row_count, 16 AS column_count
UNION ALL SELECT 'segment_summary', (SELECT count(DISTINCT segment_label) FROM dim), 6
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM purchases), 12
