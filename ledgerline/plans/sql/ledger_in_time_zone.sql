-- Account ledger with the display time in Asia/Singapore.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time,
       strftime(timezone('Asia/Singapore', to_timestamp(CAST(floor(transaction_time / 1000) AS BIGINT))),
                '%Y-%m-%d %H:%M:%S') AS friendly_date,
       card_used_diff, balance_diff
FROM ledger
