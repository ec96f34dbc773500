WITH ledger AS (
    SELECT transaction_id, count(*) AS n, max(usd)::DOUBLE AS top, max(event_ts) AS newest,
           list_sort(list(DISTINCT (amount, currency))) AS versions
    FROM valid_records WHERE transaction_id <> '' GROUP BY transaction_id
),
sent AS (
    SELECT transaction_id, count(*) AS n, max(usd)::DOUBLE AS top,
           list_sort(list(DISTINCT (amount, currency))) AS versions
    FROM valid_messages WHERE transaction_id <> '' AND source = 'ledger-export'
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN ledger.n IS NULL THEN 'NOT_IN_LEDGER'
            WHEN sent.n IS NULL THEN 'NOT_PUBLISHED'
            ELSE 'AMOUNT_DIFFERS' END AS status,
       coalesce(ledger.n, 0) AS ledger_rows, coalesce(sent.n, 0) AS topic_messages,
       ledger.top AS ledger_max_usd, sent.top AS topic_max_usd
FROM ledger FULL JOIN sent USING (transaction_id)
WHERE ledger.n IS NULL
   OR (sent.n IS NULL AND newest >= (SELECT min(kafka_ts) FROM log_messages))
   OR ledger.versions <> sent.versions
