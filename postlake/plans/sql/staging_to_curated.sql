WITH texts AS (SELECT *, content AS text FROM ${latest_staged_copies})
SELECT post_id, platform, user_id, display_name, content, likes, comments, followers, impressions, reach, saves,
       hashtags, mentions, event_timestamp, event_date, detected_language,
       cuenta_verificada, es_patrocinado, tipo_contenido, ubicacion, filtro_usado
FROM ${language_of_texts}
