WITH visits AS (
    SELECT DISTINCT user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM ${rated_posts}
    WHERE user_id <> ''
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(week_start) FROM visits) - cohort_week) // 7))::INTEGER AS weeks_later
    FROM visits
    GROUP BY cohort_week
)
SELECT grid.cohort_week, weeks_later, cohort_size, count(user_id) AS active_authors,
       count(user_id) / cohort_size AS retention
FROM grid
LEFT JOIN visits ON visits.cohort_week = grid.cohort_week AND week_start = grid.cohort_week + 7 * weeks_later
GROUP BY 1, 2, 3
