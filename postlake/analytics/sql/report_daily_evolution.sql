SELECT event_date, platform,
       count(*) AS posts_del_dia,
       round(avg(engagement_units) / 100) / 100 AS engagement_promedio,
       count(*) FILTER (is_trending) AS posts_trending,
       round(avg(toxicity_units)) / 10000 AS toxicidad_promedio
FROM ${features_in_units}
GROUP BY ALL
