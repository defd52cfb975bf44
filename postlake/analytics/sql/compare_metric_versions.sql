WITH compared AS (
    SELECT platform, engagement_rate,
           CASE WHEN followers > 0 THEN (likes::DOUBLE + comments + saves) / followers ELSE 0 END AS old_rate,
           coalesce(old_rate >= 0.05::DOUBLE, false) AS by_old,
           coalesce(is_trending, false) AS by_new
    FROM ${rated_posts}
)
SELECT platform, count(*) AS posts, count(old_rate) AS rated_old, count(engagement_rate) AS rated_new,
       avg(old_rate) AS avg_old, avg(engagement_rate) AS avg_new,
       count(*) FILTER (by_old AND by_new) AS trending_both,
       count(*) FILTER (by_old AND NOT by_new) AS trending_old_only,
       count(*) FILTER (by_new AND NOT by_old) AS trending_new_only
FROM compared
GROUP BY platform
