SELECT grouping(region, currency, transaction_type)::INTEGER AS rollup_level,
       region, currency, transaction_type, $five_measures,
       count(DISTINCT account_id) AS account_count
FROM valid_records
GROUP BY CUBE (region, currency, transaction_type)
HAVING count(*) > 0
