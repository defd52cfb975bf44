WITH payloads AS (
    SELECT DISTINCT seq_no, arrived, document FROM ${decoded_records} WHERE readable
), fields AS (
    SELECT arrived, entry.key AS field, entry.type
    FROM payloads, json_each(document) AS entry
    QUALIFY row_number() OVER (PARTITION BY seq_no, entry.key ORDER BY entry.id DESC) = 1
)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number'
       END AS kind,
       count(*) AS records,
       count(*) / (SELECT count(*) FROM payloads) AS share,
       min(arrived) AS first_seen,
       max(arrived) AS last_seen,
       field IN (SELECT column_name FROM (DESCRIBE raw_posts)) AS declared
FROM fields
GROUP BY 1, 2
