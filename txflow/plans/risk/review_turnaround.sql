WITH verdicts AS (
    SELECT transaction_id, min(reviewed_at) AS decided_at, count(DISTINCT is_fraud) > 1 AS disputed
    FROM review_outcomes WHERE is_fraud IS NOT NULL GROUP BY ALL
),
queues AS (
    SELECT region, risk_score, count(*) AS n, count(*) FILTER (disputed) AS disputed_count,
           list_sort(list((epoch_us(decided_at) - epoch_us(event_ts)) / 1e6)) AS waits
    FROM distinct_transactions JOIN verdicts USING (transaction_id) GROUP BY ALL
)
SELECT region, risk_score, n AS decided_count, disputed_count,
       waits[(50 * n + 99) // 100] AS p50_seconds, waits[(95 * n + 99) // 100] AS p95_seconds,
       waits[n] AS max_seconds
FROM queues
