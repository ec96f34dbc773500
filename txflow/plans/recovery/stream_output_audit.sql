SELECT partition, count(*) AS message_count, count(*) - count(dq_reason) AS stored_count,
       count(dq_reason) AS rejected_count,
       0::BIGINT AS missing_count, 0::BIGINT AS doubled_count, 0::BIGINT AS expired_count
FROM checked_messages GROUP BY partition
