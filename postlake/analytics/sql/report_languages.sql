SELECT detected_language,
       count(*) AS total_posts,
       round(avg(engagement_units) / 100) / 100 AS avg_engagement_pct,
       round(avg(toxicity_units)) / 10000 AS avg_toxicity,
       count(*) FILTER (is_toxic) AS posts_toxicos
FROM ${features_in_units}
GROUP BY ALL
