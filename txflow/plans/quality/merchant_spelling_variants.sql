WITH spellings AS (
    SELECT merchant, lower(regexp_replace(nfc_normalize(merchant), '^ +| +\z', '', 'g')) AS folded,
           count(*) AS tx_count, sum(usd)::DOUBLE AS volume_usd
    FROM valid_records GROUP BY merchant
)
SELECT merchant,
       first_value(merchant) OVER (PARTITION BY folded ORDER BY tx_count DESC, merchant)
           AS preferred_merchant,
       count(*) OVER (PARTITION BY folded) AS spelling_count, tx_count, volume_usd
FROM spellings
WHERE folded <> ''
QUALIFY spelling_count > 1
