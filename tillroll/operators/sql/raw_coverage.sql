-- Time range and exact distinct customers, invoices and countries of the raw table.
SELECT min(invoicedate) AS earliest_date, max(invoicedate) AS latest_date,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice) AS unique_invoices,
       count(DISTINCT country) AS countries
FROM order_lines
