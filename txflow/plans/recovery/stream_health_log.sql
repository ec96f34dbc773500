WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, kafka_ts) AS delivery_start FROM checked_messages
), deliveries AS (
    SELECT *, lag(watermark_ts) OVER (ORDER BY delivery_start) AS earlier_watermark
    FROM (
        SELECT delivery_start, count(*) AS message_count, count(dq_reason) AS reject_count,
               date_trunc('millisecond', max(max(event_ts) FILTER (dq_reason IS NULL))
                   OVER (ORDER BY delivery_start)) - INTERVAL 10 MINUTE AS watermark_ts
        FROM delivered GROUP BY delivery_start
    )
), counted AS (
    SELECT window_end, min(delivery_start) AS opened
    FROM delivered JOIN deliveries USING (delivery_start)
    WHERE dq_reason IS NULL AND coalesce(window_end > earlier_watermark, true)
    GROUP BY window_end, merchant, region, transaction_type
)
SELECT delivery_start, message_count, reject_count, watermark_ts,
       count(*) FILTER (window_end <= watermark_ts) AS written_groups,
       count(*) FILTER (window_end > watermark_ts) AS open_groups
FROM deliveries
LEFT JOIN counted ON opened <= delivery_start AND coalesce(window_end > earlier_watermark, true)
GROUP BY ALL
