-- One row per repost of another known account.
SELECT *
FROM (
    SELECT id, verificado, user_id AS reposter,
           lower(trim(regexp_replace(coalesce(usuario_original, ''), '^(u/|@)', ''), ' ')) AS original_user
    FROM ${normalized_raw_posts}
    WHERE es_retweet AND id IS NOT NULL
)
WHERE reposter <> '' AND original_user NOT IN ('', reposter)
