-- Customer metrics with their global RFM quintile scores.
WITH {staging}, {customers}
SELECT customer_id, primary_country, first_purchase_date, last_purchase_date, total_orders,
       total_units, total_revenue, avg_line_value, recency_days, tenure_days, r_score, f_score, m_score
FROM scored
