-- Every stream record with the common form of its fields, and how many microseconds it took to arrive.
WITH raw_posts AS ${decoded_records}
SELECT *, epoch_us(arrived) - epoch_us(event_timestamp) AS delay FROM ${normalized_raw_posts}
