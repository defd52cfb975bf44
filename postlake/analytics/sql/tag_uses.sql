-- One row per curated post and distinct tag.
SELECT *, unnest(list_distinct([nullif(lower(ltrim(name, '#')), '') FOR name IN hashtags])) AS tag
FROM ${rated_posts}
