WITH raw_posts AS ${decoded_records}
SELECT * FROM ${lake_refresh}
