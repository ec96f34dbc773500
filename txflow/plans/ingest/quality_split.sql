SELECT transaction_id, account_id, amount, currency, transaction_type, timestamp, event_ts,
       dq_status, dq_reason,
       coalesce(dq_reason = 'MISSING_REQUIRED_FIELD' AND rest_ok, false) AS undecided
FROM checked_records
