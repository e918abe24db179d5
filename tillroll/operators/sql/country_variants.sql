-- Country spellings that differ only in case or surrounding spaces.
WITH per AS (
    SELECT country, lower(trim(country, ' ')) AS norm, count(*) AS rows FROM order_lines
    WHERE country IS NOT NULL GROUP BY country
),
v AS (SELECT *, count(*) OVER (PARTITION BY norm) AS variants FROM per)
SELECT country, norm, rows, variants FROM v WHERE variants > 1
