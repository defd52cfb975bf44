SELECT platform,
       count(*) AS total_posts,
       round(avg(engagement_units) / 100) / 100 AS avg_engagement_pct,
       round(avg(virality_units) / 100) / 10000 AS avg_virality,
       count(*) FILTER (is_trending) AS trending_posts,
       round(avg(toxicity_units)) / 10000 AS avg_toxicity
FROM ${features_in_units}
GROUP BY ALL
