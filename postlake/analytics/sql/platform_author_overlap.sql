WITH presences AS (
    SELECT user_id, if(platform = 'twitter', 'x', platform) AS network,
           sum(engagement_rate) AS total, count(engagement_rate) AS rated
    FROM ${rated_posts}
    WHERE user_id <> '' AND platform IS NOT NULL
    GROUP BY ALL
), networks AS (
    SELECT network, count(*) AS authors FROM presences GROUP BY ALL
), shared AS (
    SELECT a.network AS first, b.network AS second, count(*) AS authors,
           sum(a.total) / sum(a.rated) AS engagement_a, sum(b.total) / sum(b.rated) AS engagement_b
    FROM presences AS a JOIN presences AS b USING (user_id)
    GROUP BY ALL
)
SELECT a.network AS platform_a, b.network AS platform_b, a.authors AS authors_a, b.authors AS authors_b,
       coalesce(shared.authors, 0) AS authors_both,
       authors_both / (a.authors + b.authors - authors_both) AS jaccard,
       engagement_a, engagement_b
FROM networks AS a
JOIN networks AS b ON a.network < b.network
LEFT JOIN shared ON shared.first = a.network AND shared.second = b.network
