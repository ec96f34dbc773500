SELECT account_id, count(*) AS tx_count, sum(usd)::DOUBLE AS volume_usd,
       count(*) FILTER (is_flagged) AS flagged_count, max(risk_score) AS max_risk_score,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       last(transaction_id ORDER BY event_ts, kafka_ts, partition, "offset") AS last_transaction_id,
       last(region ORDER BY event_ts, kafka_ts, partition, "offset") AS last_region
FROM valid_messages
GROUP BY account_id
