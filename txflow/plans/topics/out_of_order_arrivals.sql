SELECT source, count(*) AS message_count, count(*) FILTER (event_ts < newest) AS overtaken_count,
       overtaken_count / message_count AS overtaken_share,
       max(epoch_us(newest) - epoch_us(event_ts)) / 1e6 AS max_step_back_seconds
FROM (
    SELECT source, event_ts, max(event_ts) OVER (
        PARTITION BY account_id ORDER BY kafka_ts, partition, "offset"
    ) AS newest
    FROM valid_messages WHERE account_id <> ''
)
GROUP BY source
