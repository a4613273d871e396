-- Lifetime summary of every card and savings account.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
c AS (SELECT account_type, bank_acc_id, min(ts) AS created_ts FROM creates GROUP BY ALL),
u AS (SELECT account_type, bank_acc_id, min(ts) AS first_update_ts, max(ts) AS last_update_ts,
             count(*) AS measure_updates, min(value) AS min_value, max(value) AS max_value,
             arg_max(value, (ts, value)) AS last_value
      FROM measure_updates GROUP BY ALL)
SELECT coalesce(c.account_type, u.account_type) AS account_type,
       coalesce(c.bank_acc_id, u.bank_acc_id) AS bank_acc_id,
       c.created_ts, u.first_update_ts, u.last_update_ts, coalesce(u.measure_updates, 0) AS measure_updates,
       u.min_value, u.max_value, u.last_value
FROM c FULL OUTER JOIN u ON c.account_type = u.account_type AND c.bank_acc_id = u.bank_acc_id
