-- The relation "texts" with the language of its column "text".
WITH tokens AS (
    SELECT text, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word
    FROM (SELECT DISTINCT text FROM texts)
    WHERE length(regexp_replace(text, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) > 10
), best AS (
    SELECT text, lang, count(*) AS hits
    FROM tokens JOIN (SELECT DISTINCT lower(word) AS word, lang FROM language_markers) USING (word)
    GROUP BY text, lang
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY hits DESC, lang) = 1
)
SELECT texts.*, coalesce(best.lang, 'unknown') AS detected_language, coalesce(hits, 0)::INTEGER AS marker_hits
FROM texts LEFT JOIN best USING (text)
