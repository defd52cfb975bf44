-- The curated zone after the staged load is merged in, with the action on each post.
WITH copies AS (
    SELECT *, true AS incoming FROM ${staging_to_curated}
    UNION ALL BY NAME
    SELECT * REPLACE (nullif(platform, '') AS platform, make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
           false AS incoming
    FROM curated_posts
)
SELECT *,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY post_id) = 2 THEN 'updated'
            ELSE 'inserted'
       END AS action
FROM copies
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_timestamp DESC, incoming DESC) = 1
