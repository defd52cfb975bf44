WITH rated AS (
    SELECT platform, engagement_rate,
           (CASE platform WHEN 'x' THEN 0.01 WHEN 'reddit' THEN 0.30 ELSE 0.06 END)::DOUBLE AS current_threshold
    FROM ${rated_posts}
    WHERE engagement_rate IS NOT NULL
)
SELECT platform, count(*) AS rated_posts, current_threshold,
       avg((engagement_rate > current_threshold)::INTEGER) AS trending_share,
       quantile_cont(engagement_rate, 0.80) AS top_20_threshold,
       quantile_cont(engagement_rate, 0.90) AS top_10_threshold,
       quantile_cont(engagement_rate, 0.95) AS top_5_threshold
FROM rated
GROUP BY platform, current_threshold
