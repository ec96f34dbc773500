WITH received AS (
    SELECT metadata['counterparty'] AS party, processing_date, sum(usd) AS received,
           min(event_ts) AS first_received_at
    FROM distinct_transactions
    WHERE transaction_type = 'TRANSFER' AND party NOT IN ('', account_id) GROUP BY ALL
),
sent AS (
    SELECT account_id AS party, processing_date, sum(usd) AS sent, max(event_ts) AS last_sent_at
    FROM distinct_transactions WHERE transaction_type IN ('TRANSFER', 'WITHDRAWAL') GROUP BY ALL
)
SELECT party AS account_id, processing_date, received::DOUBLE AS received_usd,
       sent::DOUBLE AS sent_usd, first_received_at, last_sent_at
FROM received JOIN sent USING (party, processing_date)
WHERE received >= 500 AND least(received, sent) >= 0.8 * greatest(received, sent)
  AND last_sent_at > first_received_at
