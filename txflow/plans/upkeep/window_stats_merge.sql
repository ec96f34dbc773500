SELECT merchant, region, transaction_type, $five_measures, window_start, window_end,
       count(DISTINCT time_bucket(INTERVAL 4 HOUR, kafka_ts)) AS delivery_count
FROM valid_messages
GROUP BY ALL
