WITH curated_posts AS (
    SELECT * REPLACE (content_clean AS content),
           (CASE WHEN followers > 0 THEN (likes::DOUBLE + comments + saves) / followers ELSE 0 END)::FLOAT
               AS engagement_rate,
           (CASE WHEN impressions > 0 THEN reach / impressions ELSE 0 END)::FLOAT AS virality_score
    FROM ${canonical_to_curated}
), authors AS (
    SELECT user_id, count(*) AS total_posts_by_user, count(DISTINCT event_date) AS active_days,
           avg(engagement_rate::DOUBLE) AS avg_engagement_per_user
    FROM curated_posts
    GROUP BY user_id
)
SELECT post_id, platform, detected_language, event_date, hour(event_timestamp)::INTEGER AS hour_of_day, user_id,
       engagement_rate, virality_score, engagement_rate::DOUBLE > 0.05::DOUBLE AS is_trending,
       hashtag_count, avg_hashtag_rank, best_hashtag_rank, total_posts_by_user, active_days,
       coalesce(total_posts_by_user / active_days, 0)::FLOAT AS posting_frequency,
       avg_engagement_per_user, toxicity_score, is_toxic
FROM curated_posts
JOIN ${post_hashtag_ranks} USING (post_id)
JOIN ${post_toxicity} USING (post_id)
LEFT JOIN authors USING (user_id)
