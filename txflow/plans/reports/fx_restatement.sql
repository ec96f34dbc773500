WITH revised AS (
    SELECT * FROM usable_quotes
    QUALIFY row_number() OVER (
        PARTITION BY currency, quoted_at ORDER BY fetched_at DESC, usd_rate DESC
    ) = 1
)
SELECT processing_date, r.currency, count(*) AS tx_count,
       count(*) FILTER (r.currency <> 'USD' AND usd_rate IS NULL) AS fallback_count,
       sum(usd)::DOUBLE AS fixed_volume_usd,
       sum(amount * coalesce(usd_rate, fixed_rate)) AS quoted_volume_usd
FROM valid_records r ASOF LEFT JOIN revised q ON r.currency = q.currency AND r.event_ts >= q.quoted_at
GROUP BY ALL
