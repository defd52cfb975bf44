WITH texts AS (
    SELECT post_id, user_id, content_clean AS text,
           [ltrim(name, '@') FOR name IN mention_list IF ltrim(name, '@') NOT IN ('', user_id)] AS targets
    FROM ${streamed_posts}
    WHERE id IS NOT NULL
)
SELECT DISTINCT post_id, user_id, unnest(if(len(targets) > 0, targets, [NULL])) AS target
FROM ${toxicity_of_texts}
WHERE is_toxic
