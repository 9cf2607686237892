-- Every raw order against every business rule for a single row.
WITH v AS {text_values:{source}}
SELECT 'orders' AS dataset, r.line_no,
       unnest(['datetime_present', 'revenue_range']) AS rule,
       unnest([d.text, a.text]) AS found_text,
       unnest([d.text IS NULL,
               a.text IS NOT NULL AND (a.number BETWEEN 10 AND 1000) IS NOT TRUE]) AS broken
FROM {source} r
LEFT JOIN v d ON d.text = r.datetime
LEFT JOIN v a ON a.text = r.revenue
