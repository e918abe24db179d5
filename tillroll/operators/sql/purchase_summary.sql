-- Customers, invoices, revenue and date range of the purchases.
WITH {staging}
SELECT count(DISTINCT customer_id) AS analysable_customers, count(DISTINCT invoice_id) AS purchase_invoices,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS total_revenue,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM purchases
