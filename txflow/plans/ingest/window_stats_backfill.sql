SELECT merchant, region, transaction_type, $five_measures, window_start, window_end
FROM valid_records
GROUP BY ALL
