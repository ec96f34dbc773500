-- The views that the DuckDB statements of the queries share, as common table expressions.
-- All times are UTC, without a zone.
log_messages AS (
    SELECT key, value, topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS kafka_ts,
           try(decode(key)) AS kafka_key, try(decode(value)) AS value_text
    FROM raw_messages
),
letter_messages AS (
    SELECT partition, "offset", timestamp AT TIME ZONE 'UTC' AS kafka_ts,
           try(decode(key)) AS kafka_key, try(decode(value)) AS value_text
    FROM dead_letters
),
message_records AS (
    SELECT *, $record_fields FROM (SELECT *, $json_object AS body FROM log_messages)
),
checked_messages AS (
    SELECT *, $verdict_and_enrichment FROM (SELECT *, $instant(timestamp) AS event_ts FROM message_records)
),
valid_messages AS (
    SELECT * FROM checked_messages WHERE dq_status = 'VALID'
),
checked_records AS (
    SELECT *, $verdict_and_enrichment FROM (SELECT *, $instant(timestamp) AS event_ts FROM txn_records)
),
valid_records AS (
    SELECT * FROM checked_records WHERE dq_status = 'VALID'
),
distinct_transactions AS (
    SELECT * FROM valid_records
    WHERE transaction_id <> '' AND account_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY event_ts DESC, amount DESC, is_flagged DESC NULLS LAST, account_id DESC,
                 currency DESC, transaction_type DESC, merchant DESC NULLS LAST,
                 region DESC NULLS LAST, metadata_text DESC NULLS LAST
    ) = 1
),
labels AS (
    SELECT transaction_id, is_fraud FROM review_outcomes
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
),
letters AS (
    SELECT partition AS letter_partition, "offset" AS letter_offset, kafka_ts AS letter_ts, body,
           try_cast(body ->> 'partition' AS BIGINT) AS origin_partition,
           try_cast(body ->> 'offset' AS BIGINT) AS origin_offset,
           body ->> 'dq_reason' AS stated_reason, $record_fields
    FROM (SELECT *, $json_object AS body FROM letter_messages)
    WHERE json_type(body, 'partition') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, 'offset') IN ('BIGINT', 'UBIGINT')
      AND (body ->> 'dq_reason') IS NOT NULL
),
first_letters AS (
    SELECT *, count(*) OVER (PARTITION BY origin_partition, origin_offset) AS letter_count
    FROM letters
    QUALIFY row_number() OVER (
        PARTITION BY origin_partition, origin_offset
        ORDER BY letter_ts, letter_partition, letter_offset
    ) = 1
),
final_watermark AS (
    SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 10 MINUTE AS watermark
    FROM valid_messages
),
backlog_ends AS (
    SELECT partition, max("offset") AS last_offset FROM log_messages
    WHERE kafka_ts < TIMESTAMP '2025-04-01' GROUP BY partition
),
usable_quotes AS (
    SELECT currency, usd_rate, quoted_at AT TIME ZONE 'UTC' AS quoted_at,
           fetched_at AT TIME ZONE 'UTC' AS fetched_at
    FROM fx_quotes WHERE usd_rate > 0 AND isfinite(usd_rate) AND currency <> 'USD'
)
