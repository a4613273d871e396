-- Ledger rows with working delta names.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff AS diff_cr, balance_diff AS diff_sv, account_type FROM ledger
