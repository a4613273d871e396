-- Per UTC day of the ledger: rows, balance total and card total.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT CAST(make_timestamp(transaction_time * 1000) AS DATE) AS day, count(*) AS "rows",
       sum(balance_diff) AS balance_total, sum(card_used_diff) AS card_total
FROM ledger GROUP BY ALL
