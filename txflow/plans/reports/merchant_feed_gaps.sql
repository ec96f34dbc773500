WITH windows AS (
    SELECT merchant, window_start, window_end, count(*) AS n
    FROM valid_messages WHERE merchant <> '' GROUP BY ALL
)
SELECT merchant, lag(window_end) OVER timeline AS gap_start, window_start AS gap_end,
       date_diff('minute', lag(window_end) OVER timeline, window_start) // 5 AS empty_windows,
       lag(n) OVER timeline AS count_before, n AS count_after
FROM windows
WINDOW timeline AS (PARTITION BY merchant ORDER BY window_start)
QUALIFY empty_windows >= 12
