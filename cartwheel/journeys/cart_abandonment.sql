WITH fates AS (
    SELECT product_id,
           CASE WHEN EXISTS (
                    SELECT 1 FROM shop_events p
                    WHERE p.event_name = 'purchase' AND p.user_id = a.user_id
                      AND p.product_id = a.product_id
                      AND p.datetime BETWEEN a.datetime AND a.datetime + INTERVAL 24 HOUR
                ) THEN 'bought'
                WHEN datetime > (SELECT max(datetime) FROM shop_events) - INTERVAL 24 HOUR
                THEN 'pending'
                ELSE 'abandoned' END AS fate
    FROM shop_events a
    WHERE event_name = 'add' AND product_id IS NOT NULL
), counts AS (
    SELECT product_id, count(*) AS adds, count(*) FILTER (fate = 'bought') AS bought,
           count(*) FILTER (fate = 'pending') AS pending,
           count(*) FILTER (fate = 'abandoned') AS abandoned, bought + abandoned AS settled
    FROM fates
    GROUP BY product_id
)
SELECT * EXCLUDE (settled), (abandoned * 20000 + settled) // nullif(2 * settled, 0) / 100 AS abandoned_pct
FROM counts
