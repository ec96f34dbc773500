SELECT partition, "offset", kafka_ts,
       CASE WHEN row_number() OVER (ORDER BY "offset", partition) <= 100 THEN 1 ELSE 2 END
           AS run_number,
       CASE WHEN value IS NULL THEN 'NULL_VALUE'
            WHEN value_text IS NULL THEN 'NOT_UTF8'
            WHEN json_valid(value_text) THEN 'JSON'
            ELSE 'NOT_JSON' END AS status,
       CASE WHEN status = 'JSON' THEN value_text END AS value_text,
       CASE WHEN status <> 'JSON' THEN hex(value) END AS value_hex
FROM log_messages
