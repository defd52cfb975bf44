WITH uses AS (
    SELECT id, time_bucket(INTERVAL 6 HOURS, event_timestamp) AS slot, ltrim(unnest(tag_list), '#') AS tag
    FROM ${streamed_posts}
    WHERE id IS NOT NULL AND delay BETWEEN 0 AND 21600000000
)
SELECT window_start, tag, count(DISTINCT id) AS posts,
       (row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag))::INTEGER AS "position"
FROM (SELECT id, tag, slot - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM uses WHERE tag <> '')
GROUP BY window_start, tag
QUALIFY "position" <= 10
