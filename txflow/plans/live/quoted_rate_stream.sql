SELECT partition, "offset", transaction_id, m.currency, amount,
       CASE WHEN m.currency = 'USD' THEN 'USD' WHEN quoted_at IS NULL THEN 'FIXED' ELSE 'QUOTED' END
           AS rate_origin,
       quoted_at, coalesce(q.usd_rate, fixed_rate) AS usd_rate,
       amount * coalesce(q.usd_rate, fixed_rate) AS converted_usd
FROM valid_messages m LEFT JOIN usable_quotes q ON q.currency = m.currency AND fetched_at <= kafka_ts
QUALIFY row_number() OVER (
    PARTITION BY partition, "offset" ORDER BY quoted_at DESC, fetched_at DESC, q.usd_rate DESC
) = 1
