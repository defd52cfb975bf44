-- The normalised raw posts with the first valid source of each common counter.
SELECT * EXCLUDE (likes),
       [n FOR n IN [likes, upvotes] IF n >= 0][1] AS likes,
       [n FOR n IN [comentarios, num_comentarios, replies] IF n >= 0][1] AS comments,
       [n FOR n IN [seguidores, seguidores_cuenta] IF n >= 0][1] AS followers,
       [n FOR n IN [impresiones, views] IF n >= 0][1] AS impressions,
       CASE WHEN alcance >= 0 THEN alcance END AS reach,
       CASE WHEN guardados >= 0 THEN guardados END AS saves
FROM ${normalized_raw_posts}
