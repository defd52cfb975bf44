WITH merged AS ${merged_posts}
SELECT * FROM (WITH curated_posts AS (SELECT * FROM merged) SELECT * FROM ${curated_to_features})
