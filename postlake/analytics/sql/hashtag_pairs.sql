WITH uses AS (SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS posts FROM ${tag_uses})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts_both, a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses AS a JOIN uses AS b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING count(*) >= 2
