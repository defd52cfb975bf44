-- The objects of each landed file, found by counting the braces that stand outside strings.
WITH tokens AS (
    SELECT file_path, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT file_path, regexp_extract_all(file_text, '(?s)"(?:[^"\\]|\\.)*"?|[{}]|[^"{}]+') AS parts FROM landed_files)
), nested AS (
    SELECT *, sum((token = '{')::INTEGER - (token = '}')::INTEGER) OVER (PARTITION BY file_path ORDER BY place) AS depth
    FROM tokens
), numbered AS (
    SELECT *, count(*) FILTER (token = '{' AND depth = 1) OVER (PARTITION BY file_path ORDER BY place) AS number
    FROM nested
    WHERE depth > 0 OR token = '}'
), objects AS (
    SELECT file_path, number::INTEGER AS "position", string_agg(token, '' ORDER BY place) AS document
    FROM numbered
    GROUP BY file_path, number
), documents AS (
    SELECT * FROM objects QUALIFY bool_and(json_valid(document)) OVER (PARTITION BY file_path ORDER BY "position")
)
SELECT * FROM ${fields_of_documents}
