-- Bank-wide daily flows with a grand-total row (day null).
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT CAST(make_timestamp(transaction_time * 1000) AS DATE) AS day,
       sum(CASE WHEN balance_diff > 0 THEN balance_diff ELSE 0 END) AS deposits,
       sum(CASE WHEN balance_diff < 0 THEN -balance_diff ELSE 0 END) AS withdrawals,
       sum(CASE WHEN card_used_diff > 0 THEN card_used_diff ELSE 0 END) AS card_spend,
       sum(CASE WHEN card_used_diff < 0 THEN -card_used_diff ELSE 0 END) AS card_repaid,
       count(*) AS rows
FROM ledger
GROUP BY ROLLUP (CAST(make_timestamp(transaction_time * 1000) AS DATE))
