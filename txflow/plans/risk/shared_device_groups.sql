WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, nullif(metadata['device'], '') AS device, is_flagged
    FROM valid_records WHERE account_id <> ''
),
reachable(account_id, other) AS (
    SELECT account_id, account_id FROM uses
    UNION
    SELECT reachable.account_id, there.account_id
    FROM reachable JOIN uses here ON here.account_id = other JOIN uses there USING (device)
),
members AS (
    SELECT account_id, min(other) AS group_id, count(*) AS group_size,
           count(*) FILTER (other IN (SELECT account_id FROM uses WHERE is_flagged)) AS flagged_accounts
    FROM reachable GROUP BY account_id
)
SELECT * FROM members
