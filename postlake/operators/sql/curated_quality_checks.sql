WITH judged AS (
    SELECT post_id,
           MAP {'no_platform': coalesce(platform, '') = '',
                'unknown_platform': platform NOT IN ('', 'instagram', 'reddit', 'twitter', 'x'),
                'no_author': coalesce(user_id, '') = '',
                'no_language': detected_language = 'unknown',
                'no_engagement_rate': engagement_rate IS NULL,
                'negative_counter': least(likes, comments, followers, impressions, reach, saves) < 0,
                'reach_above_impressions': reach > impressions,
                'blank_hashtag': list_contains([coalesce(tag, '') FOR tag IN hashtags], ''),
                'filed_under_wrong_date': event_date != posted_at::DATE,
                'loaded_before_posted': ingestion_timestamp < event_timestamp} AS faults
    FROM ${rated_posts}
), found AS (
    SELECT post_id, unnest(map_keys(faults)) AS fault, unnest(map_values(faults)) AS applies FROM judged
)
SELECT fault, count(*) FILTER (applies) AS posts, count(*) FILTER (applies) / nullif(count(post_id), 0) AS share,
       min(post_id) FILTER (applies) AS example_post_id
FROM (SELECT unnest(['no_platform', 'unknown_platform', 'no_author', 'no_language', 'no_engagement_rate',
                     'negative_counter', 'reach_above_impressions', 'blank_hashtag', 'filed_under_wrong_date',
                     'loaded_before_posted']) AS fault)
LEFT JOIN found USING (fault)
GROUP BY fault
