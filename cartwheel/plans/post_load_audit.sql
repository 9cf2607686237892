WITH loaded_orders AS (
    SELECT *, CASE WHEN datetime IS NOT NULL
                   THEN avg(revenue) OVER (PARTITION BY month(datetime)) END AS monthly_mean,
           count(*) OVER (PARTITION BY order_id) AS copies
    FROM {typed_orders:order_intake}
), findings AS (
    SELECT 'events' AS dataset, unnest(map_entries(MAP {
               'row_count': 0, 'not_empty': (count(*) = 0)::BIGINT, 'required_columns': 0,
               'not_null_datetime': count(*) - count(datetime),
               'not_null_month': count(*) - count(datetime),
               'not_null_weekday': count(*) - count(datetime),
               'not_null_user_id': count(*) - count(user_id),
               'not_null_event_name': count(*) - count(event_name),
               'not_null_page': count(*) - count(page)})) AS finding
    FROM {typed_events:event_intake}
    UNION ALL
    SELECT 'orders', unnest(map_entries(MAP {
               'row_count': 0, 'not_empty': (count(*) = 0)::BIGINT, 'required_columns': 0,
               'unique_order_id': count(DISTINCT order_id) FILTER (copies > 1),
               'not_null_datetime': count(*) - count(datetime),
               'not_null_month': count(*) - count(datetime),
               'not_null_weekday': count(*) - count(datetime),
               'not_null_user_id': count(*) - count(user_id),
               'not_null_product_id': count(*) - count(product_id),
               'not_null_order_id': count(*) - count(order_id),
               'not_null_revenue': count(*) - count(revenue),
               'not_null_average_revenue_for_month': count(*) - count(monthly_mean)}))
    FROM loaded_orders
)
SELECT dataset, finding.key AS rule, 'block' AS severity, finding.value AS violations,
       violations = 0 AS passed
FROM findings
