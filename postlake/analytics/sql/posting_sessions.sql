WITH paused AS (
    SELECT *, epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER (PARTITION BY user_id ORDER BY posted_at) AS pause
    FROM ${rated_posts}
    WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY posted_at) AS session
    FROM paused
)
SELECT user_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS posts,
       count(DISTINCT platform)::INTEGER AS platforms, sum(coalesce(likes, 0))::BIGINT AS total_likes
FROM numbered
GROUP BY user_id, session
