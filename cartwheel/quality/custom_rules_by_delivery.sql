WITH checks AS (
    SELECT 'events' AS dataset, delivered_on,
           unnest(['purchase_has_order_id', 'product_id_range', 'not_from_future']) AS rule,
           'warn' AS severity,
           unnest([event_name = 'purchase' AND order_id IS NULL, product_id NOT BETWEEN 1 AND 500,
                   datetime::DATE > delivered_on]) AS broken
    FROM shop_events
    UNION ALL
    SELECT 'orders', delivered_on, unnest(['not_from_future', 'revenue_positive']),
           unnest(['warn', 'block']), unnest([datetime::DATE > delivered_on, revenue <= 0])
    FROM shop_orders
)
SELECT dataset, delivered_on, rule, severity, count(*) AS row_count,
       count(*) FILTER (broken) AS violations, violations = 0 AS passed
FROM checks
GROUP BY dataset, delivered_on, rule, severity
