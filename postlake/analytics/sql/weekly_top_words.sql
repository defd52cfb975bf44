WITH pieces AS (
    SELECT post_id, week_start, detected_language, unnest(regexp_extract_all(content, '[^\p{Z}\t-\r\x{85}]+')) AS piece
    FROM ${rated_posts}
), runs AS (
    SELECT *, lower(unnest(regexp_extract_all(piece, '\p{L}+'))) AS word FROM pieces WHERE piece[1] NOT IN ('#', '@')
)
SELECT week_start, detected_language, word, count(DISTINCT post_id) AS posts,
       (row_number() OVER (PARTITION BY week_start, detected_language ORDER BY posts DESC, word))::INTEGER AS "position"
FROM runs
WHERE length(word) >= 3 AND word NOT IN (SELECT lower(word) FROM language_markers)
GROUP BY week_start, detected_language, word
QUALIFY "position" <= 20
