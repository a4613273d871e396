-- Products with measure updates that never reach the ledger.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
counts AS (SELECT account_type, bank_acc_id, count(*) AS measure_updates FROM measure_updates GROUP BY ALL)
SELECT c.account_type, c.bank_acc_id,
       CASE WHEN EXISTS (SELECT 1 FROM creates k WHERE k.account_type = c.account_type
                                                  AND k.bank_acc_id = c.bank_acc_id)
            THEN 'no_link' ELSE 'no_create' END AS reason,
       c.measure_updates
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.account_type = c.account_type
                                           AND l.bank_acc_id = c.bank_acc_id)
