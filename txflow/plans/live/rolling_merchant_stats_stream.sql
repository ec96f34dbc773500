WITH placed AS (
    SELECT merchant, usd, risk_score, is_flagged,
           date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_messages
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, merchant, $five_measures
FROM placed
WHERE window_start + INTERVAL 5 MINUTE <= (FROM final_watermark)
GROUP BY ALL
