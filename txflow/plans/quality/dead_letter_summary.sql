SELECT letter_ts::DATE AS rejected_on, stated_reason AS dq_reason, metadata['source'] AS source,
       count(*) AS rejected_count, sum(letter_count)::BIGINT AS letter_count,
       count(DISTINCT account_id) AS account_count,
       count(*) FILTER (
           coalesce(transaction_id, account_id, merchant, currency, transaction_type, region,
                    timestamp) IS NULL
           AND amount IS NULL AND is_flagged IS NULL AND metadata IS NULL
       ) AS contentless_count
FROM first_letters
GROUP BY ALL
