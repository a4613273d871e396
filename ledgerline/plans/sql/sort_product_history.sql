-- Measure updates of both lines (each product's history).
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT bank_acc_id, ts AS transaction_time, value, account_type FROM measure_updates
