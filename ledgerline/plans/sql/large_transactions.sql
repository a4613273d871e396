-- Ledger movements of at least 500,000 minor units in either direction.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff,
       account_type
FROM ledger WHERE abs(balance_diff) >= 500000 OR abs(card_used_diff) >= 500000
