WITH staged_posts AS (
    SELECT * EXCLUDE (event_timestamp) REPLACE (
               nombre_completo AS display_name,
               event_timestamp AS "timestamp",
               list_sort(list_distinct([nullif(ltrim(name, '#'), '') FOR name IN tag_list])) AS hashtags
           ),
           list_sort(list_distinct([nullif(ltrim(name, '@'), '') FOR name IN mention_list])) AS mentions
    FROM ${network_counters}
    WHERE text_length > 2
), curated_posts AS ${staging_to_curated}
SELECT features.* REPLACE (is_trending_platform AS is_trending)
FROM ${curated_to_features} AS features
JOIN ${post_engagement} USING (post_id)
