-- The incrementally merged ledger ends equal to the account ledger over the whole tables.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff
FROM ledger
