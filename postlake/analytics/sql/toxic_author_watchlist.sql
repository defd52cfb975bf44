WITH scored AS (
    SELECT post_id, user_id, is_toxic,
           count(*) FILTER (is_toxic) OVER (PARTITION BY user_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
               AS toxic_7d
    FROM curated_posts JOIN ${post_toxicity} USING (post_id)
    WHERE user_id <> ''
), targets AS (
    SELECT user_id, target
    FROM ${mentions_made} JOIN scored USING (post_id)
    WHERE is_toxic
    GROUP BY user_id, target
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, target) = 1
)
SELECT user_id, count(*) AS posts, count(*) FILTER (is_toxic) AS toxic_posts, toxic_posts / posts AS toxic_share,
       max(toxic_7d) AS worst_7d, target AS main_target
FROM scored LEFT JOIN targets USING (user_id)
GROUP BY user_id, target
HAVING toxic_posts >= 2
