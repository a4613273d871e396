-- Attributed updates with the change from the previous value.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, value, account_type, prev AS previous_value, value - coalesce(prev, 0) AS delta FROM ledger
