SELECT dataset, line_no, rule, found_text
FROM (FROM {event_rule_checks:event_intake} UNION ALL FROM {order_rule_checks:order_intake})
WHERE broken
