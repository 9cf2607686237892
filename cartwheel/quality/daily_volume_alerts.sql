WITH dates AS (
    SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE
               AS event_date
    FROM shop_events
), counts AS (
    SELECT event_date, step, count(event_name) AS event_count
    FROM (SELECT *, unnest(['view', 'click', 'add', 'purchase']) AS step FROM dates)
    LEFT JOIN shop_events ON datetime::DATE = event_date AND event_name = step
    GROUP BY ALL
), compared AS (
    SELECT c.*, median(p.event_count) AS usual_count
    FROM counts c JOIN counts p ON p.step = c.step AND c.event_date - p.event_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, CASE WHEN event_count > usual_count THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE event_count NOT BETWEEN usual_count / 2 AND usual_count * 2
  AND pow(event_count - usual_count, 2) > 9 * (usual_count + 1)
