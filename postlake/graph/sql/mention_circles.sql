WITH RECURSIVE ties AS (
    SELECT source, target FROM ${mention_graph} WHERE mutual
), reached AS (
    SELECT source AS user_id, source AS origin FROM ties
    UNION
    SELECT target, origin FROM reached JOIN ties ON source = user_id WHERE origin < target
)
SELECT user_id, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size,
       (SELECT count(*) FROM ties WHERE source = user_id) AS partners
FROM reached
GROUP BY user_id
