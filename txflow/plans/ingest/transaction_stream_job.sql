SELECT 'enriched' AS output, processing_date || '/' || coalesce(region, '') AS bucket,
       count(*) AS row_count, count(*) AS message_count, sum(usd)::DOUBLE AS volume_usd
FROM valid_messages
GROUP BY bucket
UNION ALL
SELECT 'aggregations', strftime(window_start, '%Y-%m-%d %H:%M'),
       count(DISTINCT (merchant, region, transaction_type)), count(*), sum(usd)::DOUBLE
FROM valid_messages
WHERE window_end <= (FROM final_watermark)
GROUP BY window_start
UNION ALL
SELECT 'dlq', dq_reason, count(*), count(*), NULL
FROM checked_messages
WHERE dq_status = 'INVALID'
GROUP BY dq_reason
