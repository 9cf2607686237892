WITH actions AS (
    SELECT e.user_id, CASE WHEN event_name = 'purchase' THEN o.revenue END AS amount,
           date_trunc('month', min(e.datetime) OVER (PARTITION BY e.user_id)) AS cohort,
           date_diff('month', cohort, e.datetime) AS months_since
    FROM shop_events e LEFT JOIN shop_orders o USING (order_id)
), grid AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(datetime) FROM shop_events))))
               AS months_since
    FROM actions
    GROUP BY cohort
), cells AS (
    SELECT cohort, months_since, cohort_users, count(DISTINCT user_id) AS active_users,
           coalesce(sum(amount), 0) AS amount
    FROM grid LEFT JOIN actions USING (cohort, months_since)
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since::INT AS months_since, cohort_users,
       active_users,
       (active_users * 20000 + cohort_users) // nullif(2 * cohort_users, 0) / 100 AS retention_pct,
       amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort ORDER BY cells.months_since))::DOUBLE / cohort_users
           AS cumulative_revenue_per_user
FROM cells
