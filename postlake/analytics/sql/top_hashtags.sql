SELECT platform, tag, count(*) AS posts, count(DISTINCT nullif(user_id, '')) AS authors,
       count(*) / (SELECT count(*) FROM curated_posts WHERE platform IS NOT DISTINCT FROM uses.platform) AS share,
       (rank() OVER (PARTITION BY platform ORDER BY count(*) DESC))::INTEGER AS tag_rank
FROM ${tag_uses} AS uses
GROUP BY platform, tag
QUALIFY tag_rank <= 20
