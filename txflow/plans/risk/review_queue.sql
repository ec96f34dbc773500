SELECT transaction_id, account_id, region, event_ts, risk_score, amount_usd,
       (SELECT count(*) FROM review_outcomes r WHERE r.transaction_id = t.transaction_id) AS open_reviews,
       row_number() OVER (
           PARTITION BY region ORDER BY risk_score DESC, usd DESC, transaction_id
       ) AS queue_position
FROM distinct_transactions t ANTI JOIN labels USING (transaction_id)
WHERE risk_score >= 0.7
