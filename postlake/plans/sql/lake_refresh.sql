WITH staged_posts AS ${raw_to_staging},
     curated_posts AS ${staging_to_curated}
SELECT * FROM ${curated_to_features}
