WITH first_run AS (
    SELECT partition, max("offset") AS last_offset FROM log_messages
    WHERE kafka_ts < TIMESTAMP '2025-04-01 04:00' GROUP BY partition
)
SELECT partition, "offset", CASE WHEN "offset" <= last_offset THEN 1 ELSE 2 END AS run_number,
       transaction_id, metadata['schema_version'] AS schema_version, amount_usd,
       CASE WHEN run_number = 2 THEN body ->> 'entry_mode' END AS entry_mode,
       CASE WHEN run_number = 2 AND json_type(body, '$.client.build') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.client.build' AS BIGINT) END AS client_build
FROM valid_messages LEFT JOIN first_run USING (partition)
