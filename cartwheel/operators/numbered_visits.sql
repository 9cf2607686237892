-- Events with the number of the visit that they belong to.
SELECT * EXCLUDE (opens),
       (sum(opens) OVER (PARTITION BY user_id ORDER BY datetime))::BIGINT AS visit_no
FROM (
    SELECT *,
           coalesce(datetime > lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)
                               + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM {source}
)
