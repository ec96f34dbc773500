SELECT transaction_id, count(*) AS delivery_count, count(DISTINCT value) AS payload_count,
       min(kafka_ts) AS first_logged_at, max(kafka_ts) AS last_logged_at,
       (sum(usd) - first(usd ORDER BY kafka_ts, partition, "offset"))::DOUBLE AS excess_usd
FROM valid_messages
WHERE transaction_id <> ''
GROUP BY transaction_id
HAVING count(*) > 1
