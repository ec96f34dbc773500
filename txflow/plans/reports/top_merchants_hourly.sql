WITH merchants AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, region, merchant, count(*) AS tx_count,
           sum(usd) AS volume
    FROM valid_records WHERE transaction_type = 'PURCHASE' AND merchant <> '' GROUP BY ALL
)
SELECT hour_start, region,
       (row_number() OVER (market ORDER BY volume DESC, merchant))::INTEGER AS merchant_rank,
       merchant, tx_count, volume::DOUBLE AS volume_usd,
       volume / sum(volume) OVER market AS volume_share
FROM merchants
WINDOW market AS (PARTITION BY hour_start, region)
QUALIFY merchant_rank <= 3
