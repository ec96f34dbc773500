WITH delays AS (
    SELECT source, (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM valid_messages
),
senders AS (
    SELECT source, count(*) AS n, list(delay ORDER BY delay) AS sorted,
           count(*) FILTER (delay > 600) AS over_ten_minutes
    FROM delays GROUP BY source
)
SELECT source, n AS message_count, sorted[1] AS min_seconds,
       sorted[(50 * n + 99) // 100] AS p50_seconds, sorted[(95 * n + 99) // 100] AS p95_seconds,
       sorted[(99 * n + 99) // 100] AS p99_seconds, sorted[n] AS max_seconds, over_ten_minutes
FROM senders
