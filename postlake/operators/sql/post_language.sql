WITH texts AS (SELECT post_id, content_clean AS text FROM staged_posts)
SELECT post_id, detected_language, marker_hits FROM ${language_of_texts}
