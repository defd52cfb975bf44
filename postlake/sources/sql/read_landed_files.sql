WITH raw_posts AS ${landed_posts}
SELECT file_path, "position", id, red_social, usuario, "timestamp", content_raw, hashtags FROM ${normalized_raw_posts}
