-- Customer metrics and global RFM quintiles as of 2011-12-09 (shared prelude, after _staging).
agg AS (
    SELECT customer_id,
           max(country) AS primary_country,
           min(invoice_date) AS first_purchase_date,
           max(invoice_date) AS last_purchase_date,
           count(DISTINCT invoice_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(sum(line_revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(CAST((2 * CAST(sum(line_revenue) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
                AS DECIMAL(18,2)) AS avg_line_value,
           CAST(DATE '2011-12-09' - max(invoice_date) AS INTEGER) AS recency_days,
           CAST(max(invoice_date) - min(invoice_date) AS INTEGER) AS tenure_days
    FROM purchases
    GROUP BY customer_id
),
scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY total_orders, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY total_revenue, customer_id) AS INTEGER) AS m_score
    FROM agg
),
dim AS (
    SELECT customer_id, primary_country, first_purchase_date, last_purchase_date,
           tenure_days, recency_days, total_orders, total_units, total_revenue, avg_line_value,
           r_score, f_score, m_score,
           r_score + f_score + m_score AS rfm_total,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
           CASE
               WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
               WHEN r_score >= 3 AND f_score >= 4 AND m_score >= 4 THEN 'Loyal Customers'
               WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
               WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 3 THEN 'Potential Loyalists'
               WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'Cant Lose Them'
               WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
               WHEN r_score = 3 THEN 'Need Attention'
               ELSE 'Other'
           END AS segment_label
    FROM scored
)
