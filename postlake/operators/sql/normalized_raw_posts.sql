-- raw_posts with the common form of each field beside the field as sent.
WITH texts AS (
    SELECT *,
           coalesce(caption, texto, coalesce(titulo, '') || ' ' || coalesce(body, '')) AS content_raw,
           trim("timestamp", ' ') AS iso
    FROM raw_posts
), cleaned AS (
    SELECT *,
           content_raw
               .regexp_replace('[\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}]', '', 'g')
               .regexp_replace('[^\p{L}\p{N}\p{Z}\t-\r\x{1c}-\x{1f}\x{85}_.,;:\-''"?!#@]', ' ', 'g')
               .regexp_replace('([!?.])[!?.]+', '\1', 'g')
               .regexp_replace('[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]{2,}', ' ', 'g')
               .regexp_replace('^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS stripped
    FROM texts
)
SELECT * EXCLUDE (stripped, iso),
       id AS post_id,
       nullif(lower(trim(red_social, ' ')), '') AS platform,
       lower(trim(regexp_replace(coalesce(usuario, ''), '^(u/|@)', ''), ' ')) AS user_id,
       nullif(stripped, '') AS content_clean,
       length(nullif(stripped, ''))::INTEGER AS text_length,
       CASE WHEN hashtags IS NOT NULL THEN [lower(trim(name, ' ')) FOR name IN hashtags]
            ELSE list_sort(list_distinct([lower(name) FOR name IN regexp_extract_all(content_raw, '#([\p{L}\p{N}_]+)', 1)]))
       END AS tag_list,
       CASE WHEN menciones IS NOT NULL THEN [lower(trim(name, ' ')) FOR name IN menciones]
            ELSE list_sort(list_distinct([lower(name) FOR name IN regexp_extract_all(content_raw, '@([\p{L}\p{N}_]+)', 1)]))
       END AS mention_list,
       CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                 THEN try_cast(iso AS TIMESTAMP)
            WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                 THEN make_timestamp(epoch_us(try_cast(iso AS TIMESTAMPTZ)))
       END AS event_timestamp
FROM cleaned
