SELECT post_id, tag_list AS hashtags, mention_list AS mentions,
       len(tag_list)::INTEGER AS hashtag_count, len(mention_list)::INTEGER AS mention_count
FROM ${normalized_raw_posts}
