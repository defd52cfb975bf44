SELECT 'report_platform_trends' AS report,
       'platform,total_posts,avg_engagement_pct,avg_virality,trending_posts,avg_toxicity' AS header,
       count(*) AS row_count, coalesce(sum(total_posts), 0)::BIGINT AS count_total
FROM ${report_platform_trends}
UNION ALL
SELECT 'report_daily_evolution',
       'event_date,platform,posts_del_dia,engagement_promedio,posts_trending,toxicidad_promedio',
       count(*), coalesce(sum(posts_del_dia), 0)::BIGINT
FROM ${report_daily_evolution}
UNION ALL
SELECT 'report_languages',
       'detected_language,total_posts,avg_engagement_pct,avg_toxicity,posts_toxicos',
       count(*), coalesce(sum(total_posts), 0)::BIGINT
FROM ${report_languages}
UNION ALL
SELECT 'report_hashtag_ranks',
       'platform,mejor_ranking_hashtag,frecuencia,promedio_posts',
       count(*), coalesce(sum(frecuencia), 0)::BIGINT
FROM ${report_hashtag_ranks}
UNION ALL
SELECT 'report_active_users',
       'user_id,platform,total_posts_by_user,active_days,posts_por_dia,engagement_promedio_pct,detected_language',
       count(*), coalesce(sum(total_posts_by_user), 0)::BIGINT
FROM ${report_active_users}
