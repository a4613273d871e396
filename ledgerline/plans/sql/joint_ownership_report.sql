-- Products owned by two or more accounts.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, bank_acc_id, count(DISTINCT accountId) AS owners,
       list(DISTINCT accountId ORDER BY accountId) AS owner_ids
FROM owners GROUP BY ALL HAVING count(DISTINCT accountId) >= 2
