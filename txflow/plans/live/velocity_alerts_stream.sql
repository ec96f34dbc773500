WITH instants AS (
    SELECT DISTINCT account_id, event_ts, count(*) OVER (
        PARTITION BY account_id ORDER BY epoch_us(event_ts) RANGE 599999999 PRECEDING
    ) AS tx_count
    FROM (SELECT DISTINCT account_id, transaction_id, event_ts FROM valid_messages)
    WHERE account_id <> ''
)
SELECT account_id, event_ts AS alert_ts, tx_count
FROM instants
WHERE tx_count >= 5 AND event_ts <= (FROM final_watermark)
QUALIFY coalesce(
    event_ts >= lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts) + INTERVAL 10 MINUTE, true
)
