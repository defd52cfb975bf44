-- A cast to 12 decimals removes binary noise, so that ties go up.
WITH filed AS (SELECT * REPLACE (nullif(platform, '') AS platform) FROM curated_posts)
SELECT * FROM (
    WITH curated_posts AS (SELECT * FROM filed)
    SELECT post_id, platform, detected_language, event_date, hour(posted_at)::INTEGER AS hour_of_day, user_id,
           round(engagement_rate::DECIMAL(38, 12), 6)::DOUBLE AS engagement_rate,
           round(virality_score::DECIMAL(38, 12), 6)::DOUBLE AS virality_score,
           is_trending, ranks.hashtag_count,
           round(avg_hashtag_rank::DECIMAL(18, 8), 2)::DOUBLE AS avg_hashtag_rank,
           best_hashtag_rank,
           total_posts_by_user::INTEGER AS total_posts_by_user,
           active_days::INTEGER AS active_days,
           round(posting_frequency::DECIMAL(18, 8), 4)::DOUBLE::FLOAT AS posting_frequency,
           round(avg_engagement_per_user::DECIMAL(38, 12), 6)::DOUBLE AS avg_engagement_per_user,
           toxicity_score, is_toxic
    FROM ${rated_posts}
    JOIN ${post_hashtag_ranks} ranks USING (post_id)
    JOIN ${user_activity} USING (user_id)
    JOIN ${post_toxicity} USING (post_id)
)
