WITH erased AS (SELECT coalesce(list(user_id), []) AS names FROM ${toxic_author_watchlist} WHERE toxic_share >= 0.25),
     remaining AS (
         SELECT * EXCLUDE (names) REPLACE (
             [name FOR name IN mentions IF NOT coalesce(list_contains(names, lower(ltrim(name, '@'))), false)] AS mentions
         )
         FROM curated_posts, erased
         WHERE NOT list_contains(names, user_id)
     )
SELECT post_id, features.platform, features.event_date, features.user_id, mentions, avg_hashtag_rank, best_hashtag_rank
FROM (WITH curated_posts AS (SELECT * FROM remaining) SELECT * FROM ${curated_to_features}) features
JOIN remaining USING (post_id)
