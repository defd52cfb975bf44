WITH tags AS (
    SELECT platform, tag, count(*) AS posts, avg(engagement_rate) AS avg_with,
           sum(engagement_rate::DECIMAL(38, 18)) AS total, avg(is_trending::INTEGER) AS trending_share
    FROM ${tag_uses}
    WHERE engagement_rate IS NOT NULL
    GROUP BY ALL
), networks AS (
    SELECT platform, count(engagement_rate) AS all_posts, sum(engagement_rate::DECIMAL(38, 18)) AS all_total
    FROM ${rated_posts}
    GROUP BY ALL
)
SELECT tags.platform, tag, posts, avg_with,
       (all_total - total)::DOUBLE / nullif(all_posts - posts, 0) AS avg_without,
       avg_with / nullif(avg_without, 0) AS lift,
       trending_share
FROM tags JOIN networks ON tags.platform IS NOT DISTINCT FROM networks.platform
WHERE posts >= 5
