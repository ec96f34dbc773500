WITH runs AS (
    SELECT *, coalesce("offset" <= last_offset, false) AS in_first_run
    FROM valid_messages LEFT JOIN backlog_ends USING (partition)
),
first_watermark AS (
    SELECT max(event_ts) - INTERVAL 10 MINUTE FROM runs WHERE in_first_run
)
SELECT merchant, region, transaction_type, $five_measures, window_start, window_end
FROM runs
WHERE (in_first_run OR coalesce(window_end > (FROM first_watermark), true))
  AND window_end <= (FROM final_watermark)
GROUP BY ALL
