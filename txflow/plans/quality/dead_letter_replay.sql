WITH repaired AS (
    SELECT * REPLACE (upper(trim(currency, ' ')) AS currency,
                      upper(trim(transaction_type, ' ')) AS transaction_type),
           $instant(timestamp) AS event_ts
    FROM first_letters
)
SELECT origin_partition AS partition, origin_offset AS "offset",
       if(dq_status = 'VALID', 'REPLAYED', 'PARKED') AS outcome,
       stated_reason AS old_reason, dq_reason AS new_reason,
       transaction_id, account_id, amount, currency, transaction_type
FROM (SELECT *, $verdict_and_enrichment FROM repaired)
