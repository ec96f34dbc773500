WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER account + INTERVAL 5 MINUTE, true) AS opens
    FROM valid_messages
    WINDOW account AS (PARTITION BY account_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY event_ts) AS session
    FROM marked
)
SELECT account_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS tx_count, sum(usd)::DOUBLE AS volume_usd, max(risk_score) AS max_risk_score,
       count(*) FILTER (is_flagged) AS flagged_count
FROM numbered
GROUP BY account_id, session
HAVING session_end <= (FROM final_watermark)
