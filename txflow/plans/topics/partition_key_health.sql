WITH keys AS (
    SELECT partition, key, count(*) AS messages, count(*) OVER (PARTITION BY key) AS homes
    FROM log_messages WHERE key IS NOT NULL GROUP BY partition, key
),
key_figures AS (
    SELECT partition, count(*) FILTER (homes > 1) AS scattered,
           first(key ORDER BY messages DESC, key) AS top, max(messages) AS top_count
    FROM keys GROUP BY partition
)
SELECT partition, count(*) AS message_count,
       count(*) / (SELECT count(*) FROM log_messages) AS share,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (key IS NULL) AS null_keys,
       count(*) FILTER (key <> encode(account_id)) AS wrong_keys,
       count(DISTINCT key) AS distinct_keys, coalesce(scattered, 0) AS scattered_keys,
       try(decode(top)) AS top_key, coalesce(top_count, 0) AS top_key_count
FROM message_records LEFT JOIN key_figures USING (partition)
GROUP BY partition, scattered, top, top_count
