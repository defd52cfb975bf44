WITH RECURSIVE steps AS ${reposts_made},
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM ${normalized_raw_posts} WHERE verificado AND user_id <> ''
    UNION ALL
    SELECT reposter, min(hops) + 1, min(nearest_source)
    FROM reached JOIN steps ON original_user = user_id
    WHERE reposter NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY reposter
)
SELECT * FROM reached
