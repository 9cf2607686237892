SELECT 'events' AS dataset, outcome, count(*) AS row_count, NULL::DOUBLE AS revenue
FROM {typed_events:event_intake}
GROUP BY outcome
UNION ALL
SELECT 'orders', fate, count(*), sum(revenue)
FROM (
    SELECT revenue,
           CASE WHEN outcome = 'loaded' AND line_no < max(line_no) OVER (PARTITION BY order_id, outcome)
                THEN 'superseded' ELSE outcome END AS fate
    FROM {typed_orders:order_intake}
)
GROUP BY fate
