SELECT user_id,
       list_sort(list_distinct(list(usuario))) AS spellings,
       list_sort(list_distinct(list(platform))) AS platforms,
       count(*) AS raw_rows,
       count(DISTINCT id) AS posts
FROM ${normalized_raw_posts}
GROUP BY user_id
