WITH ranks AS (
    SELECT post_id, avg(hashtag_rank) AS avg_hashtag_rank, min(hashtag_rank) AS best_hashtag_rank
    FROM (SELECT post_id, platform, unnest(hashtags) AS hashtag FROM curated_posts)
    JOIN ${hashtag_ranking} USING (platform, hashtag)
    GROUP BY post_id
)
SELECT post_id, coalesce(len(hashtags), 0)::INTEGER AS hashtag_count, avg_hashtag_rank, best_hashtag_rank
FROM curated_posts LEFT JOIN ranks USING (post_id)
