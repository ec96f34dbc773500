SELECT account_id, transaction_type, processing_date, count(*) AS tx_count,
       sum(usd)::DOUBLE AS volume_usd, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, max(risk_score) AS max_risk_score
FROM distinct_transactions
WHERE usd BETWEEN 8000 AND 10000
GROUP BY ALL
HAVING count(*) > 1
