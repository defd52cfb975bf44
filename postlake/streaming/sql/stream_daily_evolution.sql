WITH raw_posts AS ${decoded_records},
     staged_posts AS ${raw_to_staging},
     curated_posts AS ${latest_staged_copies}
SELECT event_date, platform, count(*) AS posts_del_dia, 100 * avg(engagement_rate) AS engagement_promedio,
       count(*) FILTER (is_trending) AS posts_trending, avg(toxicity_score::DOUBLE) AS toxicidad_promedio
FROM ${rated_posts} JOIN ${post_toxicity} USING (post_id)
GROUP BY ALL
