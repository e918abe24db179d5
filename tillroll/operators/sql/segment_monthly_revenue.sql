-- Monthly revenue, orders and customers per current segment.
WITH {staging}, {customers},
sales AS (SELECT p.*, d.segment_label FROM purchases p LEFT JOIN dim d USING (customer_id))
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, segment_label,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT invoice_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM sales
WHERE invoice_date BETWEEN DATE '2009-12-01' AND DATE '2011-12-31'
GROUP BY ALL
