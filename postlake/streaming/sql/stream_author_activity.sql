SELECT user_id, count(DISTINCT id) AS posts, count(DISTINCT event_timestamp::DATE) AS active_days,
       posts / active_days AS posting_frequency, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM ${streamed_posts}
WHERE id IS NOT NULL AND event_timestamp IS NOT NULL AND user_id <> ''
GROUP BY user_id
