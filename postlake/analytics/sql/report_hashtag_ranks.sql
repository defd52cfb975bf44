SELECT platform,
       min(best_hashtag_rank) AS mejor_ranking_hashtag,
       count(DISTINCT best_hashtag_rank) AS frecuencia,
       count(best_hashtag_rank) / frecuencia AS promedio_posts
FROM ${curated_to_features}
GROUP BY platform
HAVING frecuencia > 0
ORDER BY mejor_ranking_hashtag, platform
LIMIT 20
