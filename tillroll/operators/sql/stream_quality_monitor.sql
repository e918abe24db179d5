-- Feed events failing each cleaning rule per arrival hour.
WITH {feed}
SELECT date_trunc('hour', first_arrived_at) AS arrival_hour, count(*) AS events,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '') AS missing_customer,
       count(*) FILTER (WHERE price IS NULL OR price <= 0) AS bad_price,
       count(*) FILTER (WHERE description IS NULL OR trim(description, ' ') = '') AS missing_description,
       count(*) FILTER (WHERE stockcode IS NULL OR stockcode IN (SELECT code FROM excluded_codes)) AS excluded_code,
       count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS cancellations
FROM ev GROUP BY 1
