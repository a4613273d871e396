-- Account ledger with each product's first change measured from its opening value.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
opening AS (
    SELECT account_type, bank_acc_id, opening FROM (
        SELECT *, row_number() OVER (PARTITION BY account_type, bank_acc_id
                                     ORDER BY ts, opening NULLS FIRST) AS rn
        FROM creates) WHERE rn = 1
),
d AS (
    SELECT l.*, l.value - coalesce(l.prev, o.opening, 0) AS delta
    FROM ledger l LEFT JOIN opening o USING (account_type, bank_acc_id)
)
SELECT accountId, bank_acc_id, transaction_time, friendly_date,
       CASE WHEN account_type = 'credit_card' THEN delta ELSE 0 END AS card_used_diff,
       CASE WHEN account_type = 'saving_account' THEN delta ELSE 0 END AS balance_diff
FROM d
