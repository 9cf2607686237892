-- Every raw event against every business rule for a single row.
WITH v AS {text_values:{source}}
SELECT 'events' AS dataset, r.line_no,
       unnest(['datetime_format', 'user_id_range', 'product_id_range', 'event_name_allowed',
               'page_allowed', 'order_id_only_on_purchase']) AS rule,
       unnest([d.text, u.text, p.text, n.text, g.text, o.text]) AS found_text,
       unnest([d.text IS NOT NULL AND d.exact_time IS NULL,
               u.text IS NOT NULL AND (u.number BETWEEN 1 AND 10000) IS NOT TRUE,
               p.text IS NOT NULL AND (p.number BETWEEN 1 AND 500) IS NOT TRUE,
               (n.text IN ('view', 'click', 'add', 'purchase')) IS NOT TRUE,
               (g.text IN ('main_page', 'search', 'catalog', 'recommendations', 'pdp', 'cart'))
                   IS NOT TRUE,
               o.text IS NOT NULL AND n.text IS DISTINCT FROM 'purchase']) AS broken
FROM {source} r
LEFT JOIN v d ON d.text = r.datetime
LEFT JOIN v u ON u.text = r.user_id
LEFT JOIN v n ON n.text = r.event_name
LEFT JOIN v g ON g.text = r.page
LEFT JOIN v p ON p.text = r.product_id
LEFT JOIN v o ON o.text = r.order_id
