WITH charts AS (
    SELECT platform, week_start, tag, count(*) AS posts,
           (rank() OVER (PARTITION BY platform, week_start ORDER BY count(*) DESC))::INTEGER AS tag_rank
    FROM ${tag_uses}
    GROUP BY platform, week_start, tag
)
SELECT this.*, coalesce(previous.posts, 0) AS previous_posts, previous.tag_rank AS previous_rank,
       previous.tag_rank - this.tag_rank AS rank_gain
FROM charts AS this
LEFT JOIN charts AS previous
    ON previous.platform IS NOT DISTINCT FROM this.platform
    AND previous.tag = this.tag
    AND previous.week_start = this.week_start - 7
WHERE this.tag_rank <= 20
