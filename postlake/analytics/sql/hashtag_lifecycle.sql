WITH uses AS (
    SELECT tag, posted_at, event_date, if(platform = 'twitter', 'x', platform) AS network
    FROM ${tag_uses}
    WHERE platform IS NOT NULL
), traced AS (
    SELECT *,
           first_value(network) OVER (PARTITION BY tag ORDER BY posted_at, network) AS origin_platform,
           count(*) OVER (PARTITION BY tag, event_date) AS day_posts,
           event_date - (dense_rank() OVER (PARTITION BY tag ORDER BY event_date))::INTEGER AS island
    FROM uses
)
SELECT tag, count(*) AS posts, min(posted_at) AS first_seen, max(posted_at) AS last_seen, origin_platform,
       min(posted_at) FILTER (network <> origin_platform) AS crossed_at,
       first(event_date ORDER BY day_posts DESC, event_date) AS peak_date,
       max(streak)::INTEGER AS longest_streak
FROM (SELECT *, count(DISTINCT event_date) OVER (PARTITION BY tag, island) AS streak FROM traced)
GROUP BY tag, origin_platform
