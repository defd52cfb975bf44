SELECT grouping(platform, detected_language, week_start)::INTEGER AS level, platform, detected_language, week_start,
       count(*) AS posts, count(DISTINCT nullif(user_id, '')) AS authors,
       count(*) FILTER (is_trending) AS trending_posts, count(*) FILTER (is_toxic) AS toxic_posts,
       avg(engagement_rate) AS avg_engagement, avg(virality_score) AS avg_virality
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM ${curated_to_features})
GROUP BY CUBE (platform, detected_language, week_start)
HAVING count(*) > 0
