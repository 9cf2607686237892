WITH dates AS (
    SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE
               AS event_date
    FROM shop_events
), active AS (
    SELECT DISTINCT user_id, datetime::DATE AS day,
           min(datetime::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM shop_events
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS users_1_day,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7_days,
       count(DISTINCT user_id) AS users_28_days,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM dates LEFT JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
