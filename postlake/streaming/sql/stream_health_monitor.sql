WITH records AS (
    SELECT seq_no, partition_key, date_trunc('hour', arrived) AS arrival_hour, readable, delay, count(*) AS deliveries
    FROM ${streamed_posts}
    GROUP BY ALL
)
SELECT arrival_hour, count(*) AS records, sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND delay IS NULL) AS untimed,
       count(*) FILTER (delay > 3600000000) AS late,
       count(*) FILTER (delay < 0) AS early,
       floor(max(delay) / 1000000)::BIGINT AS max_lag_seconds,
       max(with_key) AS top_key_records
FROM (SELECT *, count(*) OVER (PARTITION BY arrival_hour, partition_key) AS with_key FROM records)
GROUP BY arrival_hour
