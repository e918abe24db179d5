-- What the customers of each month end's segments bought in the 91 days after it.
WITH {staging}, {snapshots},
later AS (
    SELECT s, customer_id, sum(line_revenue) AS revenue
    FROM purchases JOIN snaps ON invoice_date > s AND invoice_date <= s + 91
    GROUP BY 1, 2
)
SELECT s AS snapshot_date, segment_label, count(*) AS customers, count(later.customer_id) AS returning_customers,
       CAST((2000 * count(later.customer_id) + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(5,1)) AS returning_pct,
       CAST(coalesce(sum(later.revenue), 0) AS DECIMAL(28,2)) AS next_revenue
FROM held LEFT JOIN later USING (s, customer_id)
WHERE s <= DATE '2011-08-31'
GROUP BY 1, 2
