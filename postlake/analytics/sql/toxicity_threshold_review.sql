WITH texts AS (
    SELECT toxic, content AS text FROM labeled_texts WHERE toxic IS NOT NULL
), flags AS (
    SELECT threshold_pct, toxic, words > 0 AND 100 * offensive_words >= threshold_pct * words AS flagged
    FROM (SELECT unnest([1, 2, 5, 10, 15, 20, 30, 50]) AS threshold_pct) LEFT JOIN ${toxicity_of_texts} ON true
)
SELECT threshold_pct,
       count(*) FILTER (flagged AND toxic) AS true_pos,
       count(*) FILTER (flagged AND NOT toxic) AS false_pos,
       count(*) FILTER (NOT flagged AND toxic) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT toxic) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
FROM flags
GROUP BY threshold_pct
