-- One row per curated post and other account that it mentions.
SELECT *
FROM (
    SELECT post_id, user_id AS source, make_timestamp(epoch_us(event_timestamp)) AS posted_at,
           unnest(list_distinct([lower(ltrim(name, '@')) FOR name IN mentions])) AS target
    FROM curated_posts
)
WHERE source <> '' AND target NOT IN ('', source)
