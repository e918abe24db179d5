-- Products with no sale in the 90 days before 2011-12-09.
WITH {staging},
per AS (
    SELECT stock_code, max(invoice_date) AS last_sale_date, CAST(sum(quantity) AS BIGINT) AS lifetime_units,
           CAST(sum(line_revenue) AS DECIMAL(28,2)) AS lifetime_revenue
    FROM purchases WHERE invoice_date IS NOT NULL AND invoice_date <= DATE '2011-12-09'
    GROUP BY stock_code
)
SELECT stock_code, last_sale_date, CAST(DATE '2011-12-09' - last_sale_date AS INTEGER) AS days_idle,
       lifetime_units, lifetime_revenue
FROM per WHERE DATE '2011-12-09' - last_sale_date > 90
