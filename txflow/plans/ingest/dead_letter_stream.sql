SELECT account_id AS message_key, kafka_key, date_trunc('millisecond', kafka_ts) AS kafka_ts,
       partition, "offset", $record_columns, date_trunc('millisecond', event_ts) AS event_ts,
       dq_status, dq_reason
FROM checked_messages
WHERE dq_status = 'INVALID'
