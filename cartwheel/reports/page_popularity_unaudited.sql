SELECT e.page, count(*) AS page_views, count(DISTINCT e.line_no) AS plain_views
FROM {typed_events:event_intake} e
LEFT JOIN {typed_orders:order_intake} o USING (order_id)
WHERE e.event_name = 'view'
GROUP BY e.page
