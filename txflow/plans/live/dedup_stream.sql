SELECT partition, "offset", kafka_ts, transaction_id, account_id, event_ts, amount_usd
FROM valid_messages
QUALIFY transaction_id = ''
     OR row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, partition, "offset") = 1
