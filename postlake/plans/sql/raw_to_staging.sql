SELECT * EXCLUDE (sent) FROM ${staged_raw_posts}
