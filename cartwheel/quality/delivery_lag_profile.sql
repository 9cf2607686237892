WITH lags AS (
    SELECT 'events' AS dataset, (delivered_on - datetime::DATE)::INT AS lag_days FROM shop_events
    UNION ALL SELECT 'orders', (delivered_on - datetime::DATE)::INT FROM shop_orders
), counts AS (
    SELECT dataset, lag_days, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY dataset ORDER BY lag_days) AS arrived,
           sum(count(*)) OVER (PARTITION BY dataset) AS total
    FROM lags
    GROUP BY dataset, lag_days
)
SELECT dataset, lag_days, row_count,
       (arrived * 20000 + total) // nullif(2 * total, 0) / 100 AS complete_pct
FROM counts
