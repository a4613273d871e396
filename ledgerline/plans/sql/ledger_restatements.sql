-- Ledger rows added or withdrawn by events received after 2025-03-01 00:00:00 UTC.
WITH old_acc AS (SELECT * FROM account_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
     old_crd AS (SELECT * FROM card_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
     old_sav AS (SELECT * FROM savings_events WHERE received_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
     new_acc AS (SELECT * FROM account_events),
     new_crd AS (SELECT * FROM card_events),
     new_sav AS (SELECT * FROM savings_events),
/*ledger_rows:old_*/,
/*ledger_rows:new_*/,
o AS (SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff,
             count(*) AS n FROM old_ledger GROUP BY ALL),
n AS (SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff,
             count(*) AS n FROM new_ledger GROUP BY ALL),
d AS (
    SELECT coalesce(n.accountId, o.accountId) AS accountId,
           coalesce(n.bank_acc_id, o.bank_acc_id) AS bank_acc_id,
           coalesce(n.transaction_time, o.transaction_time) AS transaction_time,
           coalesce(n.friendly_date, o.friendly_date) AS friendly_date,
           coalesce(n.card_used_diff, o.card_used_diff) AS card_used_diff,
           coalesce(n.balance_diff, o.balance_diff) AS balance_diff,
           coalesce(n.n, 0) - coalesce(o.n, 0) AS k
    FROM n FULL OUTER JOIN o
      ON n.accountId = o.accountId AND n.bank_acc_id = o.bank_acc_id
     AND n.transaction_time = o.transaction_time AND n.friendly_date = o.friendly_date
     AND n.card_used_diff = o.card_used_diff AND n.balance_diff = o.balance_diff
)
SELECT accountId, bank_acc_id, transaction_time, friendly_date, card_used_diff, balance_diff,
       CASE WHEN k > 0 THEN 'added' ELSE 'removed' END AS change
FROM d, range(abs(k)) AS copies(i)
WHERE k <> 0
