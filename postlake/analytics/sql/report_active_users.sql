SELECT DISTINCT user_id, platform, total_posts_by_user, active_days,
       round(posting_frequency::VARCHAR::DECIMAL(30, 8), 2)::DOUBLE AS posts_por_dia,
       round(avg_engagement_per_user::DECIMAL(30, 6) * 100, 2)::DOUBLE AS engagement_promedio_pct,
       detected_language
FROM ${curated_to_features}
ORDER BY total_posts_by_user DESC, user_id, platform NULLS LAST, detected_language
LIMIT 20
