-- RFM quintiles within each primary country.
WITH {staging}, {customers}
SELECT customer_id, primary_country,
       CAST(ntile(5) OVER (PARTITION BY primary_country ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (PARTITION BY primary_country ORDER BY total_orders, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (PARTITION BY primary_country ORDER BY total_revenue, customer_id) AS INTEGER) AS m_score,
       count(*) OVER (PARTITION BY primary_country) AS country_customers
FROM agg
