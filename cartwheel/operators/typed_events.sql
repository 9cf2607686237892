-- Raw events with typed fields, and the outcome of screening them.
WITH v AS {text_values:{source}}
SELECT r.line_no, d.exact_time AS datetime, u.id AS user_id, n.text AS event_name, g.text AS page,
       p.id AS product_id, o.id AS order_id,
       CASE WHEN d.exact_time IS NULL THEN 'bad_datetime'
            WHEN u.id IS NULL THEN 'bad_user_id'
            WHEN n.text IS NULL THEN 'bad_event_name'
            WHEN g.text IS NULL THEN 'bad_page'
            ELSE 'loaded' END AS outcome
FROM {source} r
LEFT JOIN v d ON d.text = r.datetime
LEFT JOIN v u ON u.text = r.user_id
LEFT JOIN v n ON n.text = r.event_name
LEFT JOIN v g ON g.text = r.page
LEFT JOIN v p ON p.text = r.product_id
LEFT JOIN v o ON o.text = r.order_id
