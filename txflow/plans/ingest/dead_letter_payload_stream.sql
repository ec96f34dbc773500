SELECT partition, "offset", date_trunc('millisecond', kafka_ts) AS kafka_ts,
       account_id AS message_key, transaction_id, dq_reason, hex(key) AS key_hex,
       hex(value) AS value_hex, octet_length(value) AS value_bytes
FROM checked_messages
WHERE dq_status = 'INVALID'
