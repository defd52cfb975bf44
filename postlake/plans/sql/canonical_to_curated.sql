WITH timed AS (
    SELECT *,
           trim("timestamp", ' ') AS iso,
           CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                     THEN try_cast(iso AS TIMESTAMP)
                WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                     THEN make_timestamp(epoch_us(try_cast(iso AS TIMESTAMPTZ)))
           END AS event_timestamp
    FROM canonical_posts
), texts AS (
    SELECT *, content AS text
    FROM timed
    QUALIFY row_number() OVER (
        PARTITION BY post_id
        ORDER BY event_timestamp DESC NULLS LAST, content NULLS LAST,
                 platform NULLS FIRST, user_id NULLS FIRST, "timestamp" NULLS FIRST,
                 [coalesce('>' || name, '') FOR name IN hashtags] NULLS FIRST,
                 likes NULLS FIRST, comments NULLS FIRST, followers NULLS FIRST,
                 impressions NULLS FIRST, reach NULLS FIRST, saves NULLS FIRST
    ) = 1
)
SELECT post_id, nullif(lower(trim(platform, ' ')), '') AS platform, user_id, content,
       trim(regexp_replace(content, '[ \t-\r]+', ' ', 'g'), ' ') AS content_clean,
       hashtags, likes, comments, followers, impressions, reach, saves,
       event_timestamp, event_timestamp::DATE AS event_date, detected_language
FROM ${language_of_texts}
WHERE post_id IS NOT NULL AND content IS NOT NULL AND event_timestamp IS NOT NULL
