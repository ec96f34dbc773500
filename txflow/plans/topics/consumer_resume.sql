WITH extents AS (
    SELECT partition, min("offset") AS lowest, max("offset") + 1 AS new_next_offset
    FROM log_messages GROUP BY partition
),
positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
starts AS (
    SELECT group_id, partition, new_next_offset,
           coalesce(next_offset NOT BETWEEN lowest AND new_next_offset, true) AS was_reset,
           if(was_reset, lowest, next_offset) AS start_offset
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id FROM extents)
    LEFT JOIN positions USING (group_id, partition)
)
SELECT group_id, partition, start_offset, was_reset,
       count(*) FILTER ("offset" >= start_offset) AS messages_read,
       coalesce(sum(octet_length(value)) FILTER ("offset" >= start_offset), 0)::BIGINT AS bytes_read,
       new_next_offset
FROM starts JOIN log_messages USING (partition)
GROUP BY ALL
