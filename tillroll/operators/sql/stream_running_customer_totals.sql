-- Running feed purchase totals per customer.
WITH {feed}
SELECT customer_id, count(*) AS lines, count(DISTINCT invoice) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, max(invoicedate) AS last_purchase_ts,
       max(first_arrived_at) AS last_arrived_at
FROM fp GROUP BY customer_id
