-- Invoices whose lines disagree on customer, country or time.
SELECT invoice, count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries,
       count(DISTINCT invoicedate) AS timestamps, count(*) AS lines
FROM order_lines WHERE invoice IS NOT NULL
GROUP BY invoice
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1 OR count(DISTINCT invoicedate) > 1
