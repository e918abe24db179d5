-- Staged order lines: valid raw rows conformed to the staging columns (shared prelude).
stg AS (
    SELECT invoice AS invoice_id,
           customer_id,
           stockcode AS stock_code,
           trim(description, ' ') AS product_description,
           invoicedate AS invoice_ts,
           CAST(invoicedate AS DATE) AS invoice_date,
           CAST(year(invoicedate) AS INTEGER) AS invoice_year,
           CAST(month(invoicedate) AS INTEGER) AS invoice_month,
           CAST(day(invoicedate) AS INTEGER) AS invoice_day,
           CAST(dayofweek(invoicedate) AS INTEGER) AS invoice_dayofweek,
           CAST(hour(invoicedate) AS INTEGER) AS invoice_hour,
           quantity,
           price AS unit_price,
           CAST(round(CAST(quantity AS DECIMAL(20,0)) * price, 2) AS DECIMAL(18,2)) AS line_revenue,
           country,
           coalesce(starts_with(invoice, 'C'), false) AS is_cancellation,
           coalesce(quantity < 0, false) AS is_return,
           (customer_id IS NULL OR trim(customer_id, ' ') = '') AS is_guest_checkout
    FROM order_lines
    WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
      AND price > 0
      AND description IS NOT NULL AND trim(description, ' ') <> ''
      AND stockcode IS NOT NULL
      AND stockcode NOT IN (SELECT code FROM excluded_codes)
),
purchases AS (
    SELECT * FROM stg WHERE NOT is_return AND NOT is_cancellation AND quantity > 0
),
returns AS (
    SELECT * FROM stg WHERE is_return OR is_cancellation
)
