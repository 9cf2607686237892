WITH whole AS (
    SELECT first(page ORDER BY datetime, page) AS landing_page,
           epoch_us(max(datetime)) - epoch_us(min(datetime)) AS micros,
           bool_or(event_name = 'purchase') AS bought
    FROM {numbered_visits:shop_events}
    GROUP BY user_id, visit_no
)
SELECT landing_page, count(*) AS visits, count(*) FILTER (micros = 0) AS bounces,
       count(*) FILTER (bought) AS buying_visits,
       (buying_visits * 20000 + visits) // nullif(2 * visits, 0) / 100 AS conversion_pct,
       avg(micros) / 1e6 AS mean_seconds
FROM whole
GROUP BY landing_page
