WITH both_sources AS (
    SELECT *, (transaction_id, account_id, merchant, amount, currency, transaction_type,
               nullif(region, ''), timestamp, is_flagged, metadata_text) AS content
    FROM (SELECT 'history' AS origin, * FROM valid_records
          UNION ALL BY NAME SELECT 'stream' AS origin, * FROM valid_messages)
)
SELECT origin, partition, "offset", transaction_id, account_id, event_ts, processing_date,
       nullif(region, '') AS region, risk_score, amount_usd
FROM both_sources
QUALIFY origin = 'history' OR NOT bool_or(origin = 'history') OVER (PARTITION BY content)
