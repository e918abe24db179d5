-- The product dimension: description, invoices, units, revenue and mean unit price per code.
WITH {staging}
SELECT stock_code,
       max(product_description) AS product_description,
       count(DISTINCT invoice_id) AS times_purchased,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) AS avg_unit_price
FROM purchases
GROUP BY stock_code
