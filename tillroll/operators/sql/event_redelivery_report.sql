-- Deliveries, events and repeated deliveries per arrival day.
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS k FROM line_events
)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(*) FILTER (WHERE k > 1) AS repeat_deliveries
FROM d GROUP BY 1
