WITH days AS (
    SELECT processing_date, region, count(*) AS tx_count,
           count(DISTINCT account_id) AS account_count, count(DISTINCT merchant) AS merchant_count,
           sum(usd)::DOUBLE AS volume_usd, count(*) FILTER (is_flagged) AS flagged_count,
           coalesce(sum(usd) FILTER (risk_score >= 0.7), 0)::DOUBLE AS high_risk_usd
    FROM valid_records GROUP BY ALL
)
SELECT today.*, yesterday.volume_usd AS previous_volume_usd
FROM days today LEFT JOIN days yesterday
  ON yesterday.processing_date = today.processing_date - 1
 AND yesterday.region IS NOT DISTINCT FROM today.region
