-- Update times as UTC text.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, bank_acc_id, ts, strftime(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS friendly_date FROM measure_updates
