-- Update times as epoch seconds.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, bank_acc_id, ts, ts / 1000 AS seconds, CAST(floor(ts / 1000) AS BIGINT) AS whole_seconds FROM measure_updates
