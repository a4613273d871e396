-- Ledger rows computed the direct way, from the CTEs {p}acc, {p}crd and {p}sav (the logs):
-- every measure update joined to every matching (link event, keyed create) pair, and the
-- previous value taken per product over the joined rows, ordered by ts, value, owner id.
{p}links AS (
    SELECT id AS accountId, "set".savings_account_id AS link_value, ts AS link_ts,
           'saving_account' AS account_type
    FROM {p}acc WHERE op = 'u' AND "set".savings_account_id IS NOT NULL
    UNION ALL
    SELECT id, "set".card_id, ts, 'credit_card'
    FROM {p}acc WHERE op = 'u' AND "set".card_id IS NOT NULL
),
{p}creates AS (
    SELECT id AS bank_acc_id, data.savings_account_id AS key_value, ts,
           data.balance AS opening, 'saving_account' AS account_type
    FROM {p}sav WHERE op = 'c' AND data.savings_account_id IS NOT NULL
    UNION ALL
    SELECT id, data.card_id, ts, data.credit_used, 'credit_card'
    FROM {p}crd WHERE op = 'c' AND data.card_id IS NOT NULL
),
{p}owners AS (
    SELECT l.accountId, c.bank_acc_id, c.account_type, l.link_ts
    FROM {p}links l JOIN {p}creates c
      ON l.link_value = c.key_value AND l.account_type = c.account_type AND l.link_value <> ''
),
{p}measure_updates AS (
    SELECT id AS bank_acc_id, ts, "set".balance AS value, 'saving_account' AS account_type
    FROM {p}sav WHERE op = 'u' AND "set".balance IS NOT NULL
    UNION ALL
    SELECT id, ts, "set".credit_used, 'credit_card'
    FROM {p}crd WHERE op = 'u' AND "set".credit_used IS NOT NULL
),
{p}owned AS (
    SELECT o.accountId, u.bank_acc_id, u.ts, u.value, u.account_type
    FROM {p}measure_updates u JOIN {p}owners o
      ON u.bank_acc_id = o.bank_acc_id AND u.account_type = o.account_type
),
{p}ledger AS (
    SELECT accountId, bank_acc_id, ts AS transaction_time,
           strftime(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000),
                    '%Y-%m-%d %H:%M:%S') AS friendly_date,
           CASE WHEN account_type = 'credit_card' THEN value - coalesce(prev, 0) ELSE 0 END
               AS card_used_diff,
           CASE WHEN account_type = 'saving_account' THEN value - coalesce(prev, 0) ELSE 0 END
               AS balance_diff,
           account_type, value, prev
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY account_type, bank_acc_id
                                   ORDER BY ts, value, accountId) AS prev
        FROM {p}owned
    )
)
