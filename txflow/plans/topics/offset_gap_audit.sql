SELECT partition, lag("offset") OVER log + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - lag("offset") OVER log - 1 AS missing_count,
       lag(kafka_ts) OVER log AS before_ts, kafka_ts AS after_ts
FROM log_messages
WINDOW log AS (PARTITION BY partition ORDER BY "offset")
QUALIFY missing_count > 0
