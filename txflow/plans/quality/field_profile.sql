WITH cells AS (
    SELECT unnest(['transaction_id', 'account_id', 'merchant', 'currency', 'transaction_type',
                   'region', 'timestamp']) AS field_name,
           unnest([transaction_id, account_id, merchant, currency, transaction_type,
                   region, timestamp]) AS value
    FROM (SELECT 1) LEFT JOIN txn_records ON true
    UNION ALL
    SELECT 'metadata.' || unnest(map_keys(metadata)), unnest(map_values(metadata)) FROM txn_records
),
counted AS (
    SELECT field_name, value, count(value) AS n FROM cells GROUP BY ALL
)
SELECT field_name, ((SELECT count(*) FROM txn_records) - sum(n))::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counted
GROUP BY field_name
