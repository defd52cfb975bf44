WITH daily AS (
    SELECT tag, event_date, count(*) AS posts FROM ${tag_uses} GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT coalesce(sum(posts), 0) FROM daily
            WHERE tag = today.tag AND today.event_date - event_date BETWEEN 1 AND 7) AS earlier
    FROM daily AS today
    WHERE event_date >= (SELECT min(event_date) + 7 FROM curated_posts)
)
SELECT tag, event_date, posts, earlier / 7 AS baseline, posts * 7 / nullif(earlier, 0) AS lift,
       posts >= 5 AND posts * 7 >= 3 * earlier AS is_burst
FROM compared
