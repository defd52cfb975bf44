SELECT post_id, "timestamp" AS time_text, event_timestamp,
       event_timestamp::DATE AS event_date, hour(event_timestamp)::INTEGER AS hour_of_day
FROM ${normalized_raw_posts}
