SELECT order_id, count(*) AS copies,
       count(DISTINCT (datetime, user_id, product_id, revenue)) AS versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM {typed_orders:order_intake}
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING copies > 1
