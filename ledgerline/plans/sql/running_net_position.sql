-- Running savings minus card debt of each account, in ledger order.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff,
       sum(balance_diff - card_used_diff) OVER (
           PARTITION BY accountId
           ORDER BY transaction_time, CASE WHEN account_type = 'saving_account' THEN 0 ELSE 1 END,
                    bank_acc_id, friendly_date, card_used_diff, balance_diff
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_position
FROM ledger
