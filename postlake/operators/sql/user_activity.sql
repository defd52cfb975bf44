SELECT user_id,
       count(*) AS total_posts_by_user,
       count(DISTINCT event_date) AS active_days,
       count(*) / count(DISTINCT event_date) AS posting_frequency,
       avg(engagement_rate) AS avg_engagement_per_user
FROM ${rated_posts}
GROUP BY user_id
