SELECT kafka_key, kafka_ts, partition, "offset", transaction_id
FROM message_records LEFT JOIN backlog_ends USING (partition)
WHERE coalesce("offset" > last_offset, true)
