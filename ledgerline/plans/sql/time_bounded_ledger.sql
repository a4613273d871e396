-- Each distinct measure change credited to the accounts owning the product at that moment.
WITH /*intervals*/,
pts AS (
    SELECT account_type, bank_acc_id, ts, value,
           value - coalesce(lag(value) OVER (PARTITION BY account_type, bank_acc_id ORDER BY ts, value), 0) AS delta
    FROM (
        SELECT DISTINCT 'saving_account' AS account_type, id AS bank_acc_id, ts, "set".balance AS value
        FROM savings_events WHERE op = 'u' AND "set".balance IS NOT NULL
        UNION
        SELECT DISTINCT 'credit_card', id, ts, "set".credit_used
        FROM card_events WHERE op = 'u' AND "set".credit_used IS NOT NULL
    )
)
SELECT i.accountId, p.bank_acc_id, p.ts AS transaction_time,
       strftime(make_timestamp(CAST(floor(p.ts / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS friendly_date,
       CASE WHEN p.account_type = 'credit_card' THEN p.delta ELSE 0 END AS card_used_diff,
       CASE WHEN p.account_type = 'saving_account' THEN p.delta ELSE 0 END AS balance_diff
FROM pts p JOIN intervals i
  ON i.account_type = p.account_type AND i.bank_acc_id = p.bank_acc_id
 AND i.start_ts <= p.ts AND (i.end_ts IS NULL OR p.ts < i.end_ts)
