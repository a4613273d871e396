-- Negative savings balances and card credit, once per distinct update.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT DISTINCT account_type, bank_acc_id, ts AS transaction_time, value
FROM measure_updates WHERE value < 0
