WITH outcomes AS (
    SELECT currency, account_id, [
        CASE WHEN figure IS NULL OR figure NOT BETWEEN 0.01 AND 1000000 THEN 'REJECTED'
             WHEN is_flagged THEN 'FLAGGED'
             WHEN figure > 10000 THEN 'HIGH'
             WHEN figure > 1000 THEN 'MEDIUM'
             ELSE 'LOW' END
        FOR figure IN [amount, usd::DOUBLE]
    ] AS outcome
    FROM checked_records
    WHERE rest_ok AND currency_ok AND type_ok AND amount IS NOT NULL
)
SELECT currency, outcome[1] AS current_outcome, outcome[2] AS dollar_outcome,
       count(*) AS record_count, count(DISTINCT account_id) AS account_count
FROM outcomes
GROUP BY ALL
