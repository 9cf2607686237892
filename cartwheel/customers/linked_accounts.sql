WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([e.user_id, o.user_id]) AS one, unnest([o.user_id, e.user_id]) AS other
    FROM shop_events e JOIN shop_orders o USING (order_id)
    WHERE e.event_name = 'purchase' AND e.user_id <> o.user_id
), reached(origin, user_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON one = user_id WHERE other > origin
)
SELECT user_id, (SELECT count(*) FROM links WHERE one = user_id) AS direct_links,
       min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
