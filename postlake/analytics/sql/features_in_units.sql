-- The features with rates in millionths and toxicity in ten-thousandths, so that sums are exact.
SELECT *,
       round(engagement_rate * 1000000)::HUGEINT AS engagement_units,
       round(virality_score * 1000000)::HUGEINT AS virality_units,
       round(toxicity_score * 10000)::HUGEINT AS toxicity_units
FROM ${curated_to_features}
