SELECT partition, "offset", if(dq_status = 'VALID', 'enriched', 'dlq') AS output,
       if("offset" <= last_offset, 1, 2) AS run_number, transaction_id,
       if(dq_status = 'VALID', amount_usd, NULL) AS amount_usd, dq_reason
FROM checked_messages LEFT JOIN backlog_ends USING (partition)
