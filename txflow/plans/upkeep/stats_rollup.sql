SELECT grain, date_trunc(grain, event_ts) AS period_start, merchant, region, $five_measures,
       count(DISTINCT window_start) AS active_windows
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM valid_records)
GROUP BY ALL
