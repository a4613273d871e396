-- Products with several measure updates in the same millisecond.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, bank_acc_id, ts, count(*) AS updates, count(DISTINCT value) AS distinct_values
FROM measure_updates GROUP BY ALL HAVING count(*) >= 2
