SELECT post_id, content_raw, content_clean, text_length FROM ${normalized_raw_posts}
