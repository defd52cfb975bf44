WITH judged AS (
    SELECT id,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN content_clean IS NULL THEN 'no_text'
                WHEN text_length <= 2 THEN 'short_text'
                WHEN event_timestamp IS NULL THEN 'no_time'
           END AS defect
    FROM ${normalized_raw_posts}
), outcomes AS (
    SELECT id, coalesce(defect, if(row_number() OVER (PARTITION BY id, defect) = 1, 'curated', 'duplicate')) AS outcome
    FROM judged
)
SELECT outcome, count(outcomes.outcome) AS row_count, count(DISTINCT id) AS ids,
       count(outcomes.outcome) / (SELECT nullif(count(*), 0) FROM raw_posts) AS share
FROM (SELECT unnest(['no_id', 'no_text', 'short_text', 'no_time', 'duplicate', 'curated']) AS outcome)
LEFT JOIN outcomes USING (outcome)
GROUP BY outcome
