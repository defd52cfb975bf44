SELECT original_user, count(DISTINCT id) AS reposts, count(DISTINCT reposter) AS reposters,
       count(DISTINCT reposter) FILTER (verificado) AS verified_reposters,
       rank() OVER (ORDER BY reposts DESC) AS leader_rank
FROM ${reposts_made}
GROUP BY original_user
