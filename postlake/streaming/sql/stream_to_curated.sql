WITH raw_posts AS ${decoded_records},
     staged_posts AS ${raw_to_staging}
SELECT post_id, platform, user_id, content, likes, comments, followers, impressions, reach, saves,
       hashtags, mentions, event_timestamp, event_date, detected_language
FROM ${staging_to_curated}
