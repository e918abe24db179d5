-- Share of each product's buyers who bought it on two or more invoices.
WITH {staging},
per AS (
    SELECT stock_code, customer_id, count(DISTINCT invoice_id) AS k FROM purchases
    WHERE invoice_id IS NOT NULL GROUP BY 1, 2
)
SELECT stock_code, count(*) AS buyers, count(*) FILTER (WHERE k >= 2) AS repeat_buyers,
       CAST(CAST((2 * 1000 * count(*) FILTER (WHERE k >= 2) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1))
           AS repeat_pct
FROM per GROUP BY stock_code
