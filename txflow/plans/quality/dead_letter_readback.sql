WITH checked_letters AS (
    SELECT *, $verdict_and_enrichment
    FROM (SELECT *, $instant(body ->> 'event_ts') AS event_ts FROM letters)
)
SELECT m.partition AS letter_partition, m."offset" AS letter_offset, m.kafka_ts AS letter_ts,
       m.kafka_key AS message_key, body IS NOT NULL AS is_letter,
       body ->> 'kafka_key' AS kafka_key, $instant(body ->> 'kafka_ts') AS kafka_ts,
       origin_partition AS partition, origin_offset AS "offset", $record_columns, event_ts,
       $instant(body ->> 'ingest_ts') AS ingest_ts, body ->> 'dq_status' AS dq_status,
       stated_reason AS dq_reason
FROM letter_messages m
LEFT JOIN checked_letters l ON m.partition = l.letter_partition AND m."offset" = l.letter_offset
