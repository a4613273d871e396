-- Link events matching no product: unlinks, near misses and unknown keys.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT l.accountId, l.account_type, l.link_value, l.link_ts AS ts,
       CASE WHEN l.link_value = '' THEN 'unlink'
            WHEN EXISTS (SELECT 1 FROM creates c WHERE c.account_type = l.account_type
                           AND lower(trim(c.key_value)) = lower(trim(l.link_value))) THEN 'near_match'
            ELSE 'unknown' END AS reason
FROM links l
WHERE l.link_value = ''
   OR NOT EXISTS (SELECT 1 FROM creates c WHERE c.account_type = l.account_type
                    AND c.key_value = l.link_value)
