WITH delays AS (
    SELECT platform, (make_timestamp(epoch_us(ingestion_timestamp))::DATE - event_date)::INTEGER AS delay_days
    FROM curated_posts
)
SELECT DISTINCT platform, delay_days,
       count(*) OVER (PARTITION BY platform, delay_days) AS posts,
       cume_dist() OVER (PARTITION BY platform ORDER BY delay_days) AS complete
FROM delays
