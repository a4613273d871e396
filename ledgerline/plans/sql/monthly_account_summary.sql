-- Per account and UTC month: savings and card flows and the number of transactions.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId,
       strftime(make_timestamp(transaction_time * 1000), '%Y-%m') AS month,
       sum(CASE WHEN balance_diff > 0 THEN balance_diff ELSE 0 END) AS deposits,
       sum(CASE WHEN balance_diff < 0 THEN -balance_diff ELSE 0 END) AS withdrawals,
       sum(CASE WHEN card_used_diff > 0 THEN card_used_diff ELSE 0 END) AS card_spend,
       sum(CASE WHEN card_used_diff < 0 THEN -card_used_diff ELSE 0 END) AS card_repaid,
       count(*) FILTER (WHERE balance_diff <> 0 OR card_used_diff <> 0) AS transactions
FROM ledger
GROUP BY ALL
