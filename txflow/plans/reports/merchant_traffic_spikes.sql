WITH windows AS (
    SELECT merchant, window_start, count(*) AS tx_count, sum(usd)::DOUBLE AS volume_usd
    FROM valid_messages WHERE merchant <> '' GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(tx_count) OVER (
        PARTITION BY merchant ORDER BY window_start
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING
    ), 0) AS last_hour
    FROM windows
)
SELECT merchant, window_start, tx_count, volume_usd, last_hour / 12 AS baseline_count
FROM compared
WHERE tx_count >= 5 AND 4 * tx_count > last_hour
  AND window_start >= (SELECT min(kafka_ts) + INTERVAL 1 HOUR FROM log_messages)
