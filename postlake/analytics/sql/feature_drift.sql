WITH samples AS (
    SELECT unnest(['engagement_rate', 'virality_score', 'hashtag_count', 'hour_of_day', 'toxicity_score']) AS feature,
           unnest([engagement_rate, virality_score, hashtag_count, hour_of_day, toxicity_score]::DOUBLE[]) AS "value",
           platform, date_trunc('week', event_date)::DATE AS week_start
    FROM ${curated_to_features}
), compared AS (
    SELECT *, true AS is_own FROM samples
    UNION ALL
    SELECT * REPLACE (week_start + 7 AS week_start), false FROM samples
), gaps AS (
    SELECT *, abs(count("value") FILTER (is_own) OVER so_far / nullif(count("value") FILTER (is_own) OVER cell, 0)
                  - count("value") FILTER (NOT is_own) OVER so_far
                    / nullif(count("value") FILTER (NOT is_own) OVER cell, 0)) AS gap
    FROM compared
    WINDOW cell AS (PARTITION BY feature, platform, week_start),
           so_far AS (PARTITION BY feature, platform, week_start ORDER BY "value")
)
SELECT feature, platform, week_start,
       count("value") FILTER (is_own) AS value_count,
       count(*) FILTER (is_own AND "value" IS NULL) AS null_count,
       count("value") FILTER (NOT is_own) AS previous_value_count,
       max(gap) AS distance
FROM gaps
GROUP BY feature, platform, week_start
HAVING bool_or(is_own)
