SELECT transaction_id, partition, "offset", kafka_ts,
       min(kafka_ts) OVER (PARTITION BY transaction_id) AS first_logged_at,
       account_id, merchant, amount, currency, transaction_type, is_flagged, event_ts,
       risk_score, amount_usd
FROM valid_messages
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY kafka_ts DESC, partition DESC, "offset" DESC
) = 1
