SELECT platform, hashtag, count(*) AS hashtag_frequency,
       (rank() OVER (PARTITION BY platform ORDER BY count(*) DESC))::INTEGER AS hashtag_rank
FROM (SELECT platform, unnest(hashtags) AS hashtag FROM curated_posts)
WHERE hashtag IS NOT NULL
GROUP BY platform, hashtag
