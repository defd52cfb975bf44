-- The relation "documents" with the raw fields of its JSON column "document".
SELECT *,
       unnest(from_json(document, '{
           "id": "VARCHAR", "red_social": "VARCHAR", "usuario": "VARCHAR", "timestamp": "VARCHAR",
           "caption": "VARCHAR", "texto": "VARCHAR", "titulo": "VARCHAR", "body": "VARCHAR",
           "hashtags": ["VARCHAR"], "menciones": ["VARCHAR"], "nombre_completo": "VARCHAR",
           "cuenta_verificada": "BOOLEAN", "es_patrocinado": "BOOLEAN",
           "tipo_contenido": "VARCHAR", "ubicacion": "VARCHAR", "filtro_usado": "VARCHAR",
           "coordenadas": {"lat": "DOUBLE"}, "musica": {"artista": "VARCHAR"}, "comentarios_top": ["JSON"]
       }')),
       try_cast(regexp_extract(document ->> 'likes', '^-?\d+$') AS BIGINT) AS likes,
       try_cast(regexp_extract(document ->> 'upvotes', '^-?\d+$') AS BIGINT) AS upvotes,
       try_cast(regexp_extract(document ->> 'comentarios', '^-?\d+$') AS BIGINT) AS comentarios,
       try_cast(regexp_extract(document ->> 'seguidores', '^-?\d+$') AS BIGINT) AS seguidores,
       try_cast(regexp_extract(document ->> 'impresiones', '^-?\d+$') AS BIGINT) AS impresiones,
       try_cast(regexp_extract(document ->> 'alcance', '^-?\d+$') AS BIGINT) AS alcance,
       try_cast(regexp_extract(document ->> 'guardados', '^-?\d+$') AS BIGINT) AS guardados
FROM documents
