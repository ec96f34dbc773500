WITH failures AS (
    SELECT concat_ws(',',
               if(transaction_id IS NULL, 'transaction_id', NULL),
               if(account_id IS NULL, 'account_id', NULL),
               if(amount_ok, NULL, 'amount'),
               if(currency_ok, NULL, 'currency'),
               if(type_ok, NULL, 'transaction_type'),
               if(event_ts IS NULL, 'event_ts', NULL)) AS failed_rules
    FROM checked_messages
)
SELECT failed_rules,
       if(failed_rules = '', 0, len(string_split(failed_rules, ',')))::INTEGER AS rule_count,
       count(*) AS message_count, count(*) / (SELECT count(*) FROM log_messages) AS share
FROM failures
GROUP BY failed_rules
