WITH paused AS (
    SELECT *, lower(content) AS message,
           epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER (PARTITION BY lower(content) ORDER BY posted_at) AS pause
    FROM ${rated_posts}
    WHERE user_id <> '' AND length(content) > 20
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY message ORDER BY posted_at) AS wave FROM paused
)
SELECT message, min(posted_at) AS wave_start, max(posted_at) AS wave_end, count(*) AS posts,
       count(DISTINCT user_id) AS authors, count(DISTINCT platform)::INTEGER AS platforms
FROM numbered
GROUP BY message, wave
HAVING authors >= 3
