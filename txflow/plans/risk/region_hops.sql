SELECT transaction_id, lag(transaction_id) OVER account AS previous_id, account_id, event_ts,
       lag(region) OVER account AS from_region, region AS to_region,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER account)) / 1e6 AS seconds_apart
FROM distinct_transactions
WHERE region <> ''
WINDOW account AS (PARTITION BY account_id ORDER BY event_ts, transaction_id)
QUALIFY from_region <> to_region AND seconds_apart <= 1800
