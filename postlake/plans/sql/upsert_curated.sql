SELECT post_id, platform, user_id, content, likes, hashtags, event_timestamp, event_date, detected_language, action
FROM ${merged_posts}
