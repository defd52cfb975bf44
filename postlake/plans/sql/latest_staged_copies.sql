-- The latest complete copy of each staged post.
WITH copies AS (SELECT *, 0 AS last_resort FROM staged_posts)
SELECT post_id, nullif(platform, '') AS platform, user_id, display_name, content_clean AS content,
       likes, comments, followers, impressions, reach, saves, hashtags, mentions,
       make_timestamp(epoch_us("timestamp")) AS event_timestamp,
       make_timestamp(epoch_us("timestamp"))::DATE AS event_date,
       cuenta_verificada, es_patrocinado, tipo_contenido, ubicacion, filtro_usado
FROM (WITH staged_posts AS (SELECT * FROM copies) SELECT * FROM ${kept_staged_rows})
