WITH made AS ${mentions_made}
SELECT asked.post_id, asked.target, answer.post_id AS answer_post_id,
       (epoch_us(answer.posted_at) - epoch_us(asked.posted_at)) // 1000000 AS delay_seconds
FROM made AS asked
LEFT JOIN made AS answer
    ON answer.source = asked.target AND answer.target = asked.source
    AND answer.posted_at > asked.posted_at AND answer.posted_at <= asked.posted_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY asked.post_id, asked.target ORDER BY answer.posted_at, answer.post_id) = 1
