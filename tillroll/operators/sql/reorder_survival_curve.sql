-- Share of customers who haven't ordered again after so many days; open waits count up to 2011-12-09.
WITH {staging},
days AS (SELECT DISTINCT customer_id, invoice_date AS d FROM purchases WHERE invoice_date <= DATE '2011-12-09'),
firsts AS (SELECT customer_id, min(d) AS first FROM days GROUP BY 1),
waits AS (
    SELECT customer_id, min(d) - any_value(first) AS wait, true AS ended FROM days JOIN firsts USING (customer_id) WHERE d > first GROUP BY 1
    UNION ALL
    SELECT customer_id, DATE '2011-12-09' - first, false FROM firsts
    WHERE customer_id NOT IN (SELECT customer_id FROM days JOIN firsts USING (customer_id) WHERE d > first)
),
ends AS (SELECT wait AS days, count(*) AS reordered FROM waits WHERE ended GROUP BY 1),
risks AS (SELECT days, reordered, (SELECT count(*) FROM waits WHERE wait >= days) AS at_risk FROM ends)
SELECT CAST(days AS INTEGER) AS days, at_risk, reordered,
       product(1 - reordered / at_risk) OVER (ORDER BY days) AS survival
FROM risks
