-- Transactions and volume by product type, ISO weekday and UTC hour.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type,
       CAST(isodow(make_timestamp(transaction_time * 1000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(transaction_time * 1000)) AS INTEGER) AS hour,
       count(*) AS transactions,
       sum(abs(balance_diff) + abs(card_used_diff)) AS volume
FROM ledger
WHERE balance_diff <> 0 OR card_used_diff <> 0
GROUP BY ALL
