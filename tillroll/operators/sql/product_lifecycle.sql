-- First and last sale, active months and peak month per product.
WITH {staging},
m AS (
    SELECT stock_code, date_trunc('month', invoice_date) AS month, min(invoice_date) AS f, max(invoice_date) AS l,
           sum(line_revenue) AS revenue
    FROM purchases WHERE invoice_date IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY revenue DESC, month) AS rn FROM m)
SELECT stock_code, min(f) AS first_sale_date, max(l) AS last_sale_date, count(*) AS active_months,
       CAST(max(month) FILTER (WHERE rn = 1) AS DATE) AS peak_month,
       CAST(max(revenue) FILTER (WHERE rn = 1) AS DECIMAL(28,2)) AS peak_revenue
FROM r GROUP BY stock_code
