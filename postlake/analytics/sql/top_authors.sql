WITH posts AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, platform) AS on_platform,
           count(*) OVER (PARTITION BY user_id, detected_language) AS in_language
    FROM ${rated_posts}
    WHERE user_id <> ''
)
SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id))::INTEGER AS "position",
       count(*) AS posts, count(DISTINCT event_date) AS active_days,
       first(platform ORDER BY on_platform DESC, platform) FILTER (platform IS NOT NULL) AS main_platform,
       first(detected_language ORDER BY in_language DESC, detected_language)
           FILTER (detected_language <> 'unknown') AS main_language,
       avg(engagement_rate) AS avg_engagement
FROM posts
GROUP BY user_id
QUALIFY "position" <= 20
