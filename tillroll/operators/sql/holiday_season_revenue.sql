-- Weekend and weekday revenue in and out of the holiday season per year.
WITH {staging},
cal AS (
    SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, month(d) IN (11, 12) AS is_holiday_season,
           dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(unnest(generate_series(DATE '2009-12-01', DATE '2011-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
days AS (SELECT year, is_holiday_season, is_weekend, count(*) AS days FROM cal GROUP BY ALL),
s AS (
    SELECT year, is_holiday_season, is_weekend, count(*) AS lines, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
    FROM purchases p JOIN cal ON p.invoice_date = cal.date_key GROUP BY ALL
)
SELECT year, is_holiday_season, is_weekend, days, lines, revenue, CAST(revenue AS DOUBLE) / days AS revenue_per_day
FROM s JOIN days USING (year, is_holiday_season, is_weekend)
