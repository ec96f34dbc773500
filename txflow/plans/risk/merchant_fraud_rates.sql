SELECT *, (2 * fraud_count + 3.8416 - 1.96 * sqrt(3.8416 + 4 * fraud_count * (1 - fraud_rate)))
          / (2 * (labelled_count + 3.8416)) AS rate_lower_bound
FROM (
    SELECT merchant, count(*) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count,
           coalesce(sum(usd) FILTER (is_fraud), 0)::DOUBLE AS fraud_usd,
           fraud_count / labelled_count AS fraud_rate
    FROM distinct_transactions JOIN labels USING (transaction_id)
    WHERE merchant <> '' GROUP BY merchant
)
