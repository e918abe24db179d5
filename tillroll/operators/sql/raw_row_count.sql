-- Rows of the raw table.
SELECT count(*) AS total_rows FROM order_lines
