SELECT transaction_id, account_id, event_ts,
       count(*) OVER last_hour AS count_1h,
       coalesce(sum(usd) OVER last_hour, 0)::DOUBLE AS volume_1h_usd,
       count(*) OVER last_day AS count_24h,
       coalesce(sum(usd) OVER last_day, 0)::DOUBLE AS volume_24h_usd,
       (epoch_us(event_ts) - epoch_us(max(event_ts) OVER history)) / 1e6 AS seconds_since_previous,
       CASE WHEN merchant IS NOT NULL
            THEN event_ts = min(event_ts) OVER (PARTITION BY account_id, merchant) END AS is_new_merchant
FROM distinct_transactions
WINDOW last_hour AS (PARTITION BY account_id ORDER BY event_ts
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       last_day AS (PARTITION BY account_id ORDER BY event_ts
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       history AS (PARTITION BY account_id ORDER BY event_ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
