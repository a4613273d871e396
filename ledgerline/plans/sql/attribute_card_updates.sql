-- Card credit updates repeated per owner match.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, ts AS transaction_time, value FROM owned WHERE account_type = 'credit_card'
