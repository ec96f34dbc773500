SELECT (row_number() OVER (ORDER BY "offset", partition))::INTEGER AS message_number,
       partition, "offset", kafka_ts, kafka_key, value_text
FROM log_messages
QUALIFY message_number <= 100
