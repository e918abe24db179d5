-- Customers whose scores differ from those at the month end before.
WITH {staging}, {snapshots},
pairs AS (SELECT s, lag(s) OVER (ORDER BY s) AS before FROM snaps)
SELECT b.s AS snapshot_date, b.customer_id, b.r AS r_score, b.f AS f_score, b.m AS m_score,
       b.r - a.r AS r_change, b.f - a.f AS f_change, b.m - a.m AS m_change, b.segment_label, a.segment_label AS prev_segment_label
FROM pairs JOIN held b ON b.s = pairs.s JOIN held a ON a.s = pairs.before AND a.customer_id = b.customer_id
WHERE (a.r, a.f, a.m) <> (b.r, b.f, b.m)
