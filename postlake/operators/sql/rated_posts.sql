-- curated_posts with their engagement and virality, their UTC time and their week.
WITH rated AS (
    SELECT *,
           coalesce(likes, 0)::DOUBLE + coalesce(comments, 0) AS reactions,
           CASE WHEN followers > 0 THEN (reactions + coalesce(saves, 0)) / followers
                WHEN platform IN ('x', 'twitter') AND impressions > 0 THEN (reactions + coalesce(saves, 0)) / impressions
                WHEN platform = 'reddit' AND reactions > 0 THEN coalesce(comments, 0) / reactions
           END AS engagement_rate,
           CASE WHEN platform IN ('instagram', 'x', 'twitter') AND impressions > 0 THEN reach / impressions
                WHEN platform = 'reddit' AND likes > 0 THEN comments / likes
           END AS virality_score
    FROM curated_posts
)
SELECT *,
       engagement_rate > 0.06::DOUBLE AS is_trending,
       make_timestamp(epoch_us(event_timestamp)) AS posted_at,
       date_trunc('week', event_date)::DATE AS week_start
FROM rated
