-- Every stream record, repeats included, with the raw fields of its payload.
WITH documents AS (
    SELECT seq_no, partition_key,
           make_timestamp(epoch_us(arrived_at)) AS arrived,
           json_valid(payload) AND regexp_matches(payload, '^\s*\{') AS readable,
           CASE WHEN readable THEN payload ELSE '{}' END AS document
    FROM stream_records
)
SELECT * FROM ${fields_of_documents}
