SELECT transaction_id, kafka_ts, partition, "offset",
       concat_ws(',',
           CASE WHEN account_id <> previous.account_id THEN 'account_id' END,
           CASE WHEN merchant IS DISTINCT FROM previous.merchant THEN 'merchant' END,
           CASE WHEN amount <> previous.amount THEN 'amount' END,
           CASE WHEN currency <> previous.currency THEN 'currency' END,
           CASE WHEN transaction_type <> previous.transaction_type THEN 'transaction_type' END,
           CASE WHEN region IS DISTINCT FROM previous.region THEN 'region' END,
           CASE WHEN event_ts <> previous.event_ts THEN 'event_ts' END,
           CASE WHEN is_flagged IS DISTINCT FROM previous.is_flagged THEN 'is_flagged' END
       ) AS changed_fields,
       (usd - previous.usd)::DOUBLE AS change_usd,
       (epoch_us(kafka_ts) - epoch_us(previous.kafka_ts)) / 1e6 AS seconds_after
FROM (
    SELECT *, lag(struct_pack(
        account_id, merchant, amount, currency, transaction_type, region, event_ts, is_flagged,
        usd, kafka_ts
    )) OVER (PARTITION BY transaction_id ORDER BY kafka_ts, partition, "offset") AS previous
    FROM valid_messages WHERE transaction_id <> ''
)
WHERE previous IS NOT NULL AND changed_fields <> ''
