WITH windows AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, kafka_ts) AS half_hour, source,
           count(*) AS message_count, count(dq_reason) AS reject_count
    FROM checked_messages GROUP BY ALL
)
SELECT half_hour AS window_start, half_hour + INTERVAL 30 MINUTE AS window_end, source,
       message_count, reject_count, reject_count / message_count AS reject_rate
FROM windows
WHERE reject_count >= 3 AND 5 * reject_count > message_count
  AND half_hour + INTERVAL 40 MINUTE <= (SELECT max(kafka_ts) FROM log_messages)
