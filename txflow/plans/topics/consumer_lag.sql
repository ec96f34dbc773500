WITH hours AS (
    SELECT DISTINCT date_trunc('hour', kafka_ts) + INTERVAL 1 HOUR AS as_of FROM log_messages
),
ends AS (
    SELECT as_of, partition, max("offset") + 1 AS end_offset
    FROM hours JOIN log_messages ON kafka_ts < as_of
    GROUP BY ALL
),
readers AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id FROM ends
),
positions AS (
    SELECT *,
           (SELECT min("offset") FROM log_messages m WHERE m.partition = r.partition) AS lowest,
           (SELECT next_offset FROM offset_commits c
            WHERE c.group_id = r.group_id AND c.partition = r.partition
              AND c.committed_at AT TIME ZONE 'UTC' < r.as_of
            ORDER BY committed_at DESC, next_offset DESC LIMIT 1) AS committed
    FROM readers r
),
lags AS (
    SELECT *, greatest(end_offset - greatest(coalesce(committed, lowest), lowest), 0) AS behind
    FROM positions
)
SELECT group_id, as_of, sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag,
       count(*) FILTER (committed IS NULL) AS uncommitted_partitions
FROM lags
GROUP BY ALL
