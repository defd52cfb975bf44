WITH placed AS (
    SELECT id, hashtags, floor(coordenadas.lat)::INTEGER AS lat_cell, floor(coordenadas.lon)::INTEGER AS lon_cell
    FROM raw_posts
    WHERE id IS NOT NULL AND coordenadas.lat BETWEEN -90 AND 90 AND coordenadas.lon BETWEEN -180 AND 180
), leaders AS (
    SELECT lat_cell, lon_cell, tag, count(DISTINCT id) AS ids
    FROM (SELECT *, ltrim(lower(trim(unnest(hashtags), ' ')), '#') AS tag FROM placed)
    WHERE tag <> ''
    GROUP BY lat_cell, lon_cell, tag
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY ids DESC, tag) = 1
)
SELECT lat_cell, lon_cell, count(DISTINCT id) AS posts, tag AS top_tag, coalesce(ids, 0) AS top_tag_posts
FROM placed LEFT JOIN leaders USING (lat_cell, lon_cell)
GROUP BY ALL
