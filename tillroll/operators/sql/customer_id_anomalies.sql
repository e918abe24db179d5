-- Customer ids that are not plain digit strings.
SELECT customer_id,
       CASE WHEN trim(customer_id, ' ') = '' THEN 'blank'
            WHEN regexp_matches(customer_id, '^ +[0-9]+ *$') OR regexp_matches(customer_id, '^ *[0-9]+ +$') THEN 'padded'
            WHEN regexp_matches(customer_id, '^[0-9]+\.0$') THEN 'decimal_suffix'
            ELSE 'other' END AS kind,
       count(*) AS rows
FROM order_lines
WHERE customer_id IS NOT NULL AND NOT regexp_matches(customer_id, '^[0-9]+$')
GROUP BY customer_id
