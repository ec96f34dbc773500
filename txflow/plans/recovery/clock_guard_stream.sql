WITH trusted AS (
    SELECT *, window_end + INTERVAL 10 MINUTE <= max(event_ts) OVER () AS is_closed,
           coalesce(window_end + INTERVAL 10 MINUTE <= max(event_ts) OVER earlier, false) AS is_late
    FROM valid_messages
    WHERE event_ts <= kafka_ts + INTERVAL 2 MINUTE
    WINDOW earlier AS (
        ORDER BY time_bucket(INTERVAL 4 HOUR, kafka_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT merchant, region, transaction_type, $five_measures, window_start, window_end
FROM trusted
WHERE is_closed AND NOT is_late
GROUP BY ALL
