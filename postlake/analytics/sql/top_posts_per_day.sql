SELECT event_date, platform,
       (row_number() OVER (PARTITION BY event_date, platform ORDER BY engagement_rate DESC, post_id))::INTEGER
           AS "position",
       post_id, user_id, engagement_rate, virality_score
FROM ${rated_posts}
WHERE engagement_rate IS NOT NULL
QUALIFY "position" <= 10
