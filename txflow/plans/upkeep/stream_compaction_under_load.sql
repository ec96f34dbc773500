SELECT partition, "offset", transaction_id, event_ts, processing_date, nullif(region, '') AS region,
       metadata_text, risk_score, amount_usd, 1::BIGINT AS folder_files
FROM valid_messages
