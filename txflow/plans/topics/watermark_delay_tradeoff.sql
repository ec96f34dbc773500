WITH arrivals AS (
    SELECT window_end, usd, max(event_ts) OVER (
        ORDER BY time_bucket(INTERVAL 30 SECOND, kafka_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS frontier
    FROM valid_messages
)
SELECT allowance_minutes, count(usd) AS late_count,
       count(usd) / (SELECT nullif(count(*), 0) FROM arrivals) AS late_share,
       coalesce(sum(usd), 0)::DOUBLE AS late_volume_usd,
       count(DISTINCT window_end) AS affected_windows
FROM (SELECT unnest([1, 5, 10, 30, 60, 360]) AS allowance_minutes)
LEFT JOIN arrivals ON window_end <= frontier - to_minutes(allowance_minutes)
GROUP BY allowance_minutes
