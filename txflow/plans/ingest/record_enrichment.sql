SELECT transaction_id, amount, currency, is_flagged, risk_score, amount_usd,
       processing_date, processing_hour
FROM checked_records
