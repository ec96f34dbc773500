WITH days AS (
    SELECT merchant, processing_date,
           count(*) FILTER (transaction_type = 'PURCHASE') AS purchase_count,
           count(*) FILTER (transaction_type = 'REFUND') AS refund_count,
           sum(if(transaction_type = 'PURCHASE', usd, 0)) AS purchased,
           sum(if(transaction_type = 'REFUND', usd, 0)) AS refunded
    FROM distinct_transactions
    WHERE transaction_type IN ('PURCHASE', 'REFUND') AND merchant <> ''
    GROUP BY ALL
)
SELECT merchant, processing_date, purchase_count, refund_count, purchased::DOUBLE AS purchase_usd,
       refunded::DOUBLE AS refund_usd, (purchased - refunded)::DOUBLE AS net_usd,
       sum(refunded) OVER week / nullif(sum(purchased) OVER week, 0) AS refund_rate_7d
FROM days
WINDOW week AS (PARTITION BY merchant ORDER BY processing_date RANGE INTERVAL 6 DAY PRECEDING)
