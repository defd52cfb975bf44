WITH written AS (
    SELECT *, false AS replaced FROM ${curated_to_features}
    UNION ALL
    SELECT *, true FROM (WITH curated_posts AS ${staging_to_curated} SELECT * FROM ${curated_to_features})
)
SELECT event_date, platform, replaced, count(*) AS posts,
       count(*) FILTER (is_trending) AS trending_posts, count(*) FILTER (is_toxic) AS toxic_posts
FROM written
GROUP BY event_date, platform, replaced
QUALIFY replaced = max(replaced) OVER (PARTITION BY event_date, platform)
