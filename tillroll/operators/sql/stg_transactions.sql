-- The staging table.
WITH {staging}
SELECT * FROM stg
