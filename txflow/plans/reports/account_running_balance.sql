SELECT transaction_id, account_id, event_ts, transaction_type,
       row_number() OVER account AS line_number, signed::DOUBLE AS signed_usd,
       (sum(signed) OVER account)::DOUBLE AS balance_usd
FROM (
    SELECT *, if(transaction_type IN ('DEPOSIT', 'REFUND'), usd, -usd) AS signed
    FROM distinct_transactions
)
WINDOW account AS (PARTITION BY account_id ORDER BY event_ts, transaction_id)
