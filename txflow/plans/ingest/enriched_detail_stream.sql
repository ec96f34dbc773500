SELECT kafka_key, kafka_ts, partition, "offset", $record_columns, event_ts, dq_status,
       risk_score, amount_usd, processing_date, processing_hour
FROM (SELECT * REPLACE (nullif(region, '') AS region) FROM valid_messages)
