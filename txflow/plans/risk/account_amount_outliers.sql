WITH medians AS (
    SELECT account_id, list(usd ORDER BY usd)[(count(*) + 1) // 2] AS middle
    FROM distinct_transactions GROUP BY account_id HAVING count(*) >= 10
),
deviations AS (
    SELECT account_id, middle, list_sort(list(abs(usd - middle)))[(count(*) + 1) // 2] AS deviation
    FROM distinct_transactions JOIN medians USING (account_id)
    GROUP BY account_id, middle
)
SELECT transaction_id, account_id, usd::DOUBLE AS amount_usd, middle::DOUBLE AS median_usd,
       deviation::DOUBLE AS deviation_usd, (usd - middle) / deviation AS outlier_score
FROM distinct_transactions JOIN deviations USING (account_id)
WHERE deviation > 0 AND usd - middle > 10 * deviation
