SELECT tipo_contenido, es_patrocinado, cuenta_verificada, count(*) AS posts, count(engagement_rate) AS rated_posts,
       quantile_cont(engagement_rate, 0.5) AS median_engagement, quantile_cont(engagement_rate, 0.9) AS p90_engagement,
       avg(virality_score) AS avg_virality
FROM ${rated_posts}
WHERE platform = 'instagram'
GROUP BY ALL
