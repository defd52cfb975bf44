-- The staging columns of each usable raw post, beside the whole post as it was sent.
SELECT post_id, platform, user_id, nombre_completo AS display_name, content_raw, content_clean, text_length,
       CASE WHEN likes >= 0 THEN likes END AS likes,
       CASE WHEN comentarios >= 0 THEN comentarios END AS comments,
       CASE WHEN seguidores >= 0 THEN seguidores END AS followers,
       CASE WHEN impresiones >= 0 THEN impresiones END AS impressions,
       CASE WHEN alcance >= 0 THEN alcance END AS reach,
       CASE WHEN guardados >= 0 THEN guardados END AS saves,
       tag_list AS hashtags, mention_list AS mentions,
       len(tag_list)::INTEGER AS hashtag_count, len(mention_list)::INTEGER AS mention_count,
       event_timestamp AS "timestamp",
       cuenta_verificada, es_patrocinado, tipo_contenido, ubicacion, filtro_usado, sent
FROM ${normalized_raw_posts} sent
WHERE post_id IS NOT NULL AND text_length > 2
