WITH posts AS (
    SELECT lower(trim(subreddit, ' ')) AS forum, id, comentarios_top
    FROM raw_posts
    WHERE id IS NOT NULL AND subreddit IS NOT NULL
), texts AS (
    SELECT DISTINCT forum, id, remark, remark.texto AS text
    FROM (SELECT forum, id, unnest(comentarios_top) AS remark FROM posts)
    WHERE remark IS NOT NULL
)
SELECT forum, count(DISTINCT id) AS posts, count(is_toxic) AS comments,
       count(DISTINCT lower(remark.usuario)) AS commenters, avg(remark.karma) AS avg_karma,
       count(*) FILTER (is_toxic) AS toxic_comments
FROM (SELECT DISTINCT forum, id FROM posts) LEFT JOIN ${toxicity_of_texts} USING (forum, id)
GROUP BY forum
