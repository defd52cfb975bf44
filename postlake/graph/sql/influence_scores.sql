WITH RECURSIVE edges AS (
    SELECT source, target, posts / sum(posts) OVER (PARTITION BY source) AS share FROM ${mention_graph}
), accounts AS (
    SELECT user_id, user_id NOT IN (SELECT source FROM edges) AS silent, count(*) OVER () AS n
    FROM (SELECT source AS user_id FROM edges UNION SELECT target FROM edges)
), scores AS (
    SELECT 0 AS step, user_id, silent, n, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, user_id, silent, n,
           0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + sum(if(silent, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target AS user_id, sum(score * share) AS received
        FROM scores JOIN edges ON source = scores.user_id
        GROUP BY target
    ) USING (user_id)
    WHERE step < 20
)
SELECT user_id, score AS influence, (SELECT count(*) FROM edges WHERE target = user_id) AS mentioned_by
FROM scores
WHERE step = 20
