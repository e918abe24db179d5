-- Every sale with its customer's current segment and scores.
WITH {staging}, {customers}
SELECT p.invoice_id, p.customer_id, p.stock_code, p.invoice_date, p.quantity, p.unit_price, p.line_revenue,
       p.country, d.segment_label, d.r_score, d.f_score, d.m_score
FROM purchases p LEFT JOIN dim d ON p.customer_id = d.customer_id
