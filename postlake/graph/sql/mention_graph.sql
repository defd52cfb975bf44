WITH edges AS (
    SELECT source, target, count(*) AS posts, min(posted_at) AS first_at, max(posted_at) AS last_at
    FROM ${mentions_made}
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM edges WHERE source = edge.target AND target = edge.source) AS mutual
FROM edges AS edge
