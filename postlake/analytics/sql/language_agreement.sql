WITH texts AS (
    SELECT id, lower(trim(idioma, ' ')) AS declared_language, content_clean AS text
    FROM ${normalized_raw_posts}
    WHERE id IS NOT NULL AND idioma IS NOT NULL
)
SELECT declared_language, detected_language, count(DISTINCT id) AS posts,
       posts / sum(posts) OVER (PARTITION BY declared_language) AS share
FROM ${language_of_texts}
GROUP BY declared_language, detected_language
