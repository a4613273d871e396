-- The logs without one account and the products that only it owns.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
/*payloads*/,
gone AS (
    SELECT bank_acc_id AS id, account_type FROM owners
    GROUP BY ALL HAVING bool_and(accountId = 'acc_005deece66d1')
)
SELECT log, id, op, ts, payload, received_at FROM payloads
WHERE NOT (log = 'account_events' AND id = 'acc_005deece66d1')
  AND NOT (log = 'card_events' AND id IN (SELECT id FROM gone WHERE account_type = 'credit_card'))
  AND NOT (log = 'savings_events' AND id IN (SELECT id FROM gone WHERE account_type = 'saving_account'))
