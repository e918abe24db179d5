-- New and returning customers and revenue per month.
WITH {staging},
dated AS (SELECT * FROM purchases WHERE invoice_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS fm FROM dated GROUP BY 1),
a AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(line_revenue) AS r FROM dated GROUP BY 1, 2)
SELECT CAST(m AS DATE) AS month_start,
       count(*) FILTER (WHERE m = fm) AS new_customers,
       count(*) FILTER (WHERE m <> fm) AS returning_customers,
       CAST(coalesce(sum(r) FILTER (WHERE m = fm), 0) AS DECIMAL(28,2)) AS new_revenue,
       CAST(coalesce(sum(r) FILTER (WHERE m <> fm), 0) AS DECIMAL(28,2)) AS returning_revenue
FROM a JOIN f USING (customer_id) GROUP BY 1
