WITH tokens AS (
    SELECT post_id, trim(lower(unnest(regexp_extract_all(content, '[\p{L}0-9@*]+'))), '*') AS token
    FROM (SELECT DISTINCT post_id, content FROM canonical_posts WHERE post_id IS NOT NULL)
), terms AS (
    SELECT DISTINCT lower(term) AS term FROM offensive_terms
), spellings AS (
    SELECT term, token
    FROM terms JOIN (SELECT DISTINCT token FROM tokens) ON length(token) = length(term)
    WHERE list_bool_and([
        token[i] = term[i] OR token[i] || term[i] IN ('0o', '1i', '3e', '@a', '*a', '*e', '*i', '*o', '*u')
        FOR i IN generate_series(1, length(term))
    ])
)
SELECT term, count(*) FILTER (token = term) AS plain_hits, count(*) FILTER (token <> term) AS disguised_hits,
       count(DISTINCT post_id) FILTER (token <> term) AS disguised_posts
FROM terms LEFT JOIN (spellings JOIN tokens USING (token)) USING (term)
GROUP BY term
