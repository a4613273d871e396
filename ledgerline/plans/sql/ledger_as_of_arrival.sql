-- Account ledger over the events received by 2025-03-01 00:00:00 UTC.
WITH acc AS (SELECT * FROM account_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
     crd AS (SELECT * FROM card_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
     sav AS (SELECT * FROM savings_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff
FROM ledger
