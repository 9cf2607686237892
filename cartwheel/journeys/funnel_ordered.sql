-- From every view, take the earliest possible click, then add, then purchase.
WITH chains AS (
    SELECT v.user_id, v.datetime + INTERVAL 24 HOUR AS deadline,
           [v.datetime, c.datetime, a.datetime, p.datetime] AS times
    FROM (SELECT * FROM shop_events WHERE event_name = 'view') v
    ASOF LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'click') c
        ON v.user_id = c.user_id AND v.datetime <= c.datetime
    ASOF LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'add') a
        ON v.user_id = a.user_id AND c.datetime <= a.datetime
    ASOF LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'purchase') p
        ON v.user_id = p.user_id AND a.datetime <= p.datetime
), counts AS (
    SELECT step_no, step,
           (SELECT count(DISTINCT user_id) FROM chains WHERE times[step_no] <= deadline) AS unique_users
    FROM (VALUES (1, 'view'), (2, 'click'), (3, 'add'), (4, 'purchase')) steps(step_no, step)
)
SELECT step_no, step, unique_users,
       (unique_users * 20000 + previous) // nullif(2 * previous, 0) / 100 AS from_previous_pct
FROM (SELECT *, lag(unique_users) OVER (ORDER BY step_no) AS previous FROM counts)
