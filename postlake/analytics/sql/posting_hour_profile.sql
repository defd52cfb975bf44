SELECT platform, isodow(posted_at)::INTEGER AS weekday, hour(posted_at)::INTEGER AS hour_of_day, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share,
       avg(engagement_rate) AS avg_engagement, count(*) FILTER (is_trending) AS trending_posts
FROM ${rated_posts}
GROUP BY 1, 2, 3
