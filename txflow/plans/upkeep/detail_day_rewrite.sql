SELECT partition, "offset", transaction_id, processing_date, nullif(region, '') AS region, amount_usd
FROM valid_messages
QUALIFY processing_date <> DATE '2025-03-31' OR transaction_id = '' OR row_number() OVER (
    PARTITION BY processing_date, transaction_id
    ORDER BY kafka_ts DESC, partition DESC, "offset" DESC
) = 1
