WITH counts AS (
    SELECT ts::DATE AS event_date, step_no, step,
           count(DISTINCT user_id) FILTER (event_type = step) AS unique_users
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no,
                 unnest(['view', 'click', 'signup', 'purchase']) AS step
          FROM events)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(unique_users) OVER w AS previous,
           CASE WHEN step_no > 1 THEN first_value(unique_users) OVER w END AS opening
    FROM counts
    WINDOW w AS (PARTITION BY event_date ORDER BY step_no)
)
SELECT event_date, step_no, step, unique_users,
       (unique_users * 20000 + previous) // nullif(2 * previous, 0) / 100 AS from_previous_pct,
       (unique_users * 20000 + opening) // nullif(2 * opening, 0) / 100 AS from_first_pct
FROM compared
