SELECT nullif(lower(trim(red_social, ' ')), '') AS platform,
       field,
       count(*) FILTER (n IS NULL) AS null_count,
       count(*) FILTER (n < 0) AS negative_count,
       count(*) FILTER (n = 0) AS zero_count,
       count(*) FILTER (n > 0) AS positive_count,
       min(n) AS min_value,
       max(n) AS max_value
FROM raw_posts UNPIVOT INCLUDE NULLS (
    n FOR field IN (likes, upvotes, comentarios, num_comentarios, replies, seguidores, seguidores_cuenta,
                    impresiones, views, alcance, guardados)
)
GROUP BY 1, 2
