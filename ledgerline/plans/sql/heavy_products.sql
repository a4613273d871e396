-- The twenty products of each line with the most measure updates.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
counts AS (SELECT account_type, bank_acc_id, count(*) AS updates FROM measure_updates GROUP BY ALL)
SELECT account_type, CAST(rank AS INTEGER) AS rank, bank_acc_id, updates FROM (
    SELECT *, row_number() OVER (PARTITION BY account_type ORDER BY updates DESC, bank_acc_id) AS rank
    FROM counts
) WHERE rank <= 20
