SELECT date_trunc('hour', kafka_ts) AS log_hour, source, count(*) AS message_count,
       count(*) FILTER (dq_status = 'VALID') AS valid_count,
       count(*) FILTER (dq_reason = 'AMOUNT_OUT_OF_RANGE') AS amount_rejects,
       count(*) FILTER (dq_reason = 'INVALID_CURRENCY') AS currency_rejects,
       count(*) FILTER (dq_reason = 'INVALID_TRANSACTION_TYPE') AS type_rejects,
       count(*) FILTER (dq_reason = 'MISSING_REQUIRED_FIELD') AS missing_rejects,
       count(dq_reason) / count(*) AS reject_rate
FROM checked_messages
GROUP BY ALL
