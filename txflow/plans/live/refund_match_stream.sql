SELECT r.partition AS refund_partition, r."offset" AS refund_offset,
       p.partition AS purchase_partition, p."offset" AS purchase_offset,
       r.transaction_id AS refund_id, p.transaction_id AS purchase_id, r.account_id,
       r.amount_usd AS refund_usd, p.amount_usd AS purchase_usd,
       (epoch_us(r.event_ts) - epoch_us(p.event_ts)) / 1e6 AS seconds_apart
FROM valid_messages r JOIN valid_messages p
  ON p.account_id = r.account_id AND p.transaction_id = nullif(r.metadata['refund_of'], '')
WHERE r.transaction_type = 'REFUND' AND p.transaction_type = 'PURCHASE'
  AND r.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 6 HOUR
