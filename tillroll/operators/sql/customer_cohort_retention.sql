-- Active customers and revenue of each first-purchase-month cohort in later months.
WITH {staging},
dated AS (SELECT * FROM purchases WHERE invoice_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS cm FROM dated GROUP BY 1),
sz AS (SELECT cm, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(line_revenue) AS r FROM dated GROUP BY 1, 2),
c AS (
    SELECT f.cm, CAST(date_diff('month', f.cm, a.m) AS INTEGER) AS months_since, count(*) AS active_customers,
           CAST(sum(r) AS DECIMAL(28,2)) AS revenue
    FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(c.cm AS DATE) AS cohort_month, months_since, cohort_size, active_customers, revenue,
       CAST(CAST((2 * 1000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) AS retention_pct
FROM c JOIN sz USING (cm)
