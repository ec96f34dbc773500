SELECT transaction_id, lag(transaction_id) OVER same AS previous_id, account_id, merchant, event_ts,
       amount_usd, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER same)) / 1e6 AS seconds_apart
FROM distinct_transactions
WHERE transaction_type = 'PURCHASE' AND merchant <> ''
WINDOW same AS (PARTITION BY account_id, merchant, currency, amount ORDER BY event_ts, transaction_id)
QUALIFY seconds_apart <= 60
