WITH tiers AS (
    SELECT threshold,
           count(*) FILTER (is_fraud AND risk_score >= threshold) AS true_positives,
           count(*) FILTER (NOT is_fraud AND risk_score >= threshold) AS false_positives,
           count(*) FILTER (is_fraud AND risk_score < threshold) AS false_negatives,
           count(*) FILTER (NOT is_fraud AND risk_score < threshold) AS true_negatives,
           sum(usd) FILTER (is_fraud AND risk_score < threshold) AS missed
    FROM (SELECT unnest([0.1, 0.4, 0.7, 0.9])::DOUBLE AS threshold)
    LEFT JOIN (distinct_transactions JOIN labels USING (transaction_id)) ON true
    GROUP BY threshold
)
SELECT * EXCLUDE (missed),
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       coalesce(missed, 0)::DOUBLE AS missed_fraud_usd
FROM tiers
