WITH raw_posts AS ${landed_posts},
     staged_posts AS (
         SELECT *, {'content_raw': content_raw, 'verified': coalesce(is_verified::INTEGER, -1),
                    'sponsored': coalesce(is_sponsored::INTEGER, -1)} AS last_resort
         FROM (
             SELECT * EXCLUDE (sent),
                    CASE WHEN json_type(sent.document, 'is_verified') = 'BOOLEAN'
                         THEN (sent.document ->> 'is_verified') = 'true' END AS is_verified,
                    CASE WHEN json_type(sent.document, 'is_sponsored') = 'BOOLEAN'
                         THEN (sent.document ->> 'is_sponsored') = 'true' END AS is_sponsored
             FROM ${staged_raw_posts}
         )
     ),
     texts AS (SELECT *, content_clean AS text FROM ${kept_staged_rows})
SELECT post_id, platform, user_id, display_name, content_clean AS content,
       likes, comments, followers, impressions, reach, saves, hashtags, mentions,
       "timestamp" AS event_timestamp, "timestamp"::DATE AS event_date, detected_language,
       cuenta_verificada, es_patrocinado, tipo_contenido, ubicacion, filtro_usado,
       content_raw, text_length, hashtag_count, mention_count, is_verified, is_sponsored
FROM ${language_of_texts}
