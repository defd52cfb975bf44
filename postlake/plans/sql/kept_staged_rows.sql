-- The whole row that is kept of each staged post. Its column last_resort settles what the others leave tied.
SELECT *
FROM staged_posts AS copy
WHERE post_id IS NOT NULL AND content_clean IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY "timestamp" DESC, content_clean, copy.platform NULLS FIRST, user_id NULLS FIRST, display_name NULLS FIRST,
             likes NULLS FIRST, comments NULLS FIRST, followers NULLS FIRST,
             impressions NULLS FIRST, reach NULLS FIRST, saves NULLS FIRST,
             [coalesce('>' || name, '') FOR name IN hashtags] NULLS FIRST,
             [coalesce('>' || name, '') FOR name IN mentions] NULLS FIRST,
             cuenta_verificada NULLS FIRST, es_patrocinado NULLS FIRST,
             tipo_contenido NULLS FIRST, ubicacion NULLS FIRST, filtro_usado NULLS FIRST, last_resort
) = 1
