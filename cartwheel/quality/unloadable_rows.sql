SELECT 'events' AS dataset, line_no, t.outcome AS reason, r.datetime, r.user_id, r.event_name, r.page,
       r.product_id, r.order_id, NULL::VARCHAR AS revenue
FROM event_intake r JOIN {typed_events:event_intake} t USING (line_no)
WHERE t.outcome <> 'loaded'
UNION ALL
SELECT 'orders', line_no, if(t.outcome = 'loaded', 'repeated_order_id', t.outcome), r.datetime,
       r.user_id, NULL, NULL, r.product_id, r.order_id, r.revenue
FROM order_intake r JOIN {typed_orders:order_intake} t USING (line_no)
QUALIFY t.outcome <> 'loaded' OR line_no < max(line_no) OVER (PARTITION BY t.outcome, t.order_id)
