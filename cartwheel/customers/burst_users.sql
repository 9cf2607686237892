SELECT user_id, max(recent) AS peak_events, first(datetime ORDER BY recent DESC, datetime) AS peak_at,
       count(*) AS event_count
FROM (
    SELECT user_id, datetime,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(datetime)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM shop_events
)
GROUP BY user_id
HAVING peak_events >= 30
