SELECT DISTINCT seq_no, readable, id, red_social, usuario, "timestamp", hashtags, likes, upvotes,
       coordenadas.lat AS lat, musica.artista AS artista, len(comentarios_top)::INTEGER AS top_comments
FROM ${decoded_records}
