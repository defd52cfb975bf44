SELECT post_id, user_id,
       count(*) OVER history AS prior_posts,
       count(DISTINCT posted_at::DATE) OVER history AS prior_active_days,
       count(*) OVER last_day AS posts_last_24h,
       avg(engagement_rate) OVER history AS prior_avg_engagement,
       max(posted_at) OVER history AS previous_timestamp
FROM ${rated_posts}
WHERE user_id <> ''
WINDOW history AS (PARTITION BY user_id ORDER BY epoch_us(posted_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY user_id ORDER BY epoch_us(posted_at) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
