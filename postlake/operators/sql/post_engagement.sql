SELECT post_id, engagement_rate, virality_score, is_trending,
       engagement_rate > (CASE platform WHEN 'x' THEN 0.01 WHEN 'reddit' THEN 0.30 ELSE 0.06 END)::DOUBLE
           AS is_trending_platform
FROM ${rated_posts}
