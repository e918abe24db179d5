-- Revenue over all combinations of segment and primary country, with subtotals and the total.
WITH {staging}, {customers}
SELECT CASE WHEN grouping(segment_label) = 0 AND grouping(primary_country) = 0 THEN 'both'
            WHEN grouping(segment_label) = 0 THEN 'segment'
            WHEN grouping(primary_country) = 0 THEN 'country' ELSE 'all' END AS level,
       segment_label, primary_country, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
FROM dim GROUP BY CUBE (segment_label, primary_country)
