-- One row per created account: profile, owned products, balances and ledger rows.
WITH /*current_state*/,
acc AS (SELECT * FROM account_events),
crd AS (SELECT * FROM card_events),
sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
astate AS (
    SELECT id,
           arg_max(p.name, (ts, received_at, op_rank, p.name)) FILTER (WHERE p.name IS NOT NULL) AS name,
           arg_max(p.email, (ts, received_at, op_rank, p.email)) FILTER (WHERE p.email IS NOT NULL) AS email,
           min(ts) FILTER (WHERE op = 'c') AS created_ts
    FROM applied_acc GROUP BY id
),
sstate AS (
    SELECT id, arg_max(p.balance, (ts, received_at, op_rank, p.balance)) FILTER (WHERE p.balance IS NOT NULL) AS balance
    FROM applied_sav GROUP BY id
),
cstate AS (
    SELECT id, arg_max(p.credit_used, (ts, received_at, op_rank, p.credit_used)) FILTER (WHERE p.credit_used IS NOT NULL) AS credit_used
    FROM applied_crd GROUP BY id
),
owned_products AS (SELECT DISTINCT accountId, account_type, bank_acc_id FROM owners),
sv AS (SELECT o.accountId, count(*) AS n, sum(s.balance) AS total
       FROM owned_products o LEFT JOIN sstate s ON s.id = o.bank_acc_id
       WHERE o.account_type = 'saving_account' GROUP BY ALL),
cd AS (SELECT o.accountId, count(*) AS n, sum(c.credit_used) AS total
       FROM owned_products o LEFT JOIN cstate c ON c.id = o.bank_acc_id
       WHERE o.account_type = 'credit_card' GROUP BY ALL),
lr AS (SELECT accountId, count(*) AS n FROM ledger GROUP BY ALL)
SELECT a.id AS accountId, a.name, a.email, coalesce(sv.n, 0) AS savings_products,
       coalesce(cd.n, 0) AS cards, CAST(sv.total AS BIGINT) AS total_balance,
       CAST(cd.total AS BIGINT) AS total_credit_used, coalesce(lr.n, 0) AS ledger_rows
FROM astate a
LEFT JOIN sv ON sv.accountId = a.id
LEFT JOIN cd ON cd.accountId = a.id
LEFT JOIN lr ON lr.accountId = a.id
WHERE a.created_ts IS NOT NULL
