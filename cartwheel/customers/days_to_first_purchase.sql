WITH waits AS (
    SELECT (min(datetime::DATE) FILTER (event_name = 'purchase') - min(datetime::DATE))::INT AS days
    FROM shop_events
    GROUP BY user_id
), counts AS (
    SELECT days, count(*) AS users, sum(count(*)) OVER () AS total,
           sum(count(*)) OVER (ORDER BY days NULLS LAST) AS converted
    FROM waits
    GROUP BY days
)
SELECT days, users,
       CASE WHEN days IS NOT NULL THEN (converted * 20000 + total) // (2 * total) / 100 END
           AS converted_pct
FROM counts
