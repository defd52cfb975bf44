WITH texts AS (SELECT post_id, content AS text FROM curated_posts)
SELECT post_id, words, offensive_words, toxicity_score, is_toxic FROM ${toxicity_of_texts}
