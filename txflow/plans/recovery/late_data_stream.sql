WITH judged AS (
    SELECT *, window_end <= (FROM final_watermark) AS is_closed,
           coalesce(window_end + INTERVAL 10 MINUTE <= max(event_ts) OVER earlier, false) AS is_late
    FROM valid_messages
    WINDOW earlier AS (
        ORDER BY time_bucket(INTERVAL 4 HOUR, kafka_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT window_start, is_closed, count(*) AS detail_count, count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (is_closed AND NOT is_late) AS stats_count,
       coalesce(sum(usd) FILTER (is_closed AND NOT is_late), 0)::DOUBLE AS stats_volume_usd
FROM judged
GROUP BY ALL
