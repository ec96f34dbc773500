WITH linked AS (
    SELECT r.transaction_id AS refund_id, r.metadata['refund_of'] AS purchase_id, r.usd AS refund,
           p.usd AS price, sum(if(p.usd IS NULL, NULL, r.usd)) OVER (
               PARTITION BY p.transaction_id ORDER BY r.event_ts, r.transaction_id
           ) AS so_far
    FROM distinct_transactions r LEFT JOIN distinct_transactions p
      ON p.transaction_id = r.metadata['refund_of'] AND p.transaction_type = 'PURCHASE'
     AND p.account_id = r.account_id AND p.event_ts <= r.event_ts
    WHERE r.transaction_type = 'REFUND'
)
SELECT refund_id, purchase_id,
       CASE WHEN coalesce(purchase_id, '') = '' THEN 'NO_REFERENCE'
            WHEN price IS NULL THEN 'NO_PURCHASE'
            WHEN so_far > price THEN 'OVER_REFUNDED'
            ELSE 'OK' END AS status,
       refund::DOUBLE AS refund_usd, price::DOUBLE AS purchase_usd,
       so_far::DOUBLE AS refunded_so_far_usd
FROM linked
