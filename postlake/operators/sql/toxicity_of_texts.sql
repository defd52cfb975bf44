-- The relation "texts" with the toxicity of its column "text".
WITH split AS (
    SELECT *, coalesce(regexp_extract_all(text, '[^\p{Z}\t-\r\x{85}]+'), []) AS pieces,
           (SELECT coalesce(list(lower(term)), []) FROM offensive_terms) AS terms
    FROM texts
), counted AS (
    SELECT * EXCLUDE (pieces, terms),
           len(pieces)::INTEGER AS words,
           len([piece FOR piece IN pieces
                IF list_has_any([lower(run) FOR run IN regexp_extract_all(piece, '\p{L}+')], terms)])::INTEGER
               AS offensive_words
    FROM split
), scored AS (
    SELECT *, CASE WHEN words > 0 THEN round_even(offensive_words * 10000::DOUBLE / words, 0) ELSE 0 END AS basis_points
    FROM counted
)
SELECT *, (basis_points / 10000)::FLOAT AS toxicity_score, basis_points >= 1000 AS is_toxic
FROM scored
