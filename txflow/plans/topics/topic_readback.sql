SELECT topic, partition, "offset", kafka_ts, kafka_key, value_text,
       octet_length(value) AS value_bytes,
       CASE WHEN value IS NULL THEN 'NULL_VALUE'
            WHEN value_text IS NULL THEN 'NOT_UTF8'
            WHEN json_valid(value_text) THEN 'JSON'
            ELSE 'NOT_JSON' END AS status,
       status = 'JSON' AS decodable
FROM log_messages
