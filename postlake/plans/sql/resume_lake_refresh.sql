WITH staged_posts AS ${raw_to_staging},
zones AS (
    SELECT 'staging' AS zone, platform, post_id, user_id FROM staged_posts
    UNION ALL
    SELECT unnest(['curated', 'features']), platform, post_id, user_id FROM ${latest_staged_copies}
)
SELECT zone, platform, count(*) AS row_count, count(DISTINCT post_id) AS post_count, count(DISTINCT user_id) AS user_count
FROM zones
GROUP BY ALL
