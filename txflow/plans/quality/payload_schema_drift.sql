WITH members AS (
    SELECT kafka_ts, body, metadata['schema_version'] AS schema_version,
           unnest(list_distinct(json_keys(body))) AS field_name
    FROM message_records
)
SELECT schema_version, field_name,
       CASE json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       field_name IN ('transaction_id', 'account_id', 'merchant', 'amount', 'currency',
                      'transaction_type', 'region', 'timestamp', 'is_flagged', 'metadata') AS in_schema,
       count(*) AS message_count, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM members
GROUP BY ALL
