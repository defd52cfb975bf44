SELECT id AS post_id,
       sum(n)::BIGINT AS copies,
       count(*) AS versions,
       count(DISTINCT [usuario]) AS authors,
       CASE WHEN authors > 1 THEN 'collision' WHEN versions > 1 THEN 'revision' ELSE 'retry' END AS kind
FROM (SELECT *, count(*) AS n FROM raw_posts WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id
HAVING sum(n) > 1
