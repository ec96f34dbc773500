SELECT merchant, region, transaction_type, $five_measures, window_start, window_end
FROM valid_messages
WHERE window_end <= (FROM final_watermark)
GROUP BY ALL
