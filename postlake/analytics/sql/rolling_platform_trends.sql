WITH calendar AS (
    SELECT platform, unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM curated_posts))::DATE
               AS event_date
    FROM (SELECT DISTINCT platform FROM curated_posts)
), weeks AS (
    SELECT calendar.platform, calendar.event_date,
           count(*) FILTER (post.event_date = calendar.event_date) AS posts,
           count(post_id) AS posts_7d, avg(engagement_rate) AS engagement_7d
    FROM calendar
    LEFT JOIN ${rated_posts} AS post
        ON post.platform IS NOT DISTINCT FROM calendar.platform
        AND post.event_date BETWEEN calendar.event_date - 6 AND calendar.event_date
    GROUP BY 1, 2
)
SELECT *, posts_7d / nullif(lag(posts_7d, 7) OVER (PARTITION BY platform ORDER BY event_date), 0) - 1 AS growth
FROM weeks
