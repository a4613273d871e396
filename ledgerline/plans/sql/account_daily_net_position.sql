-- End-of-day savings, card debt and net position of every account on every day.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
/*measure_history*/,
last_day AS (
    SELECT max(ts) // 86400000 AS d
    FROM (SELECT ts FROM account_events UNION ALL SELECT ts FROM card_events UNION ALL SELECT ts FROM savings_events)
),
opened AS (SELECT id AS accountId, min(ts) // 86400000 AS d0 FROM account_events WHERE op IN ('c', 'u') GROUP BY ALL),
grid AS (SELECT o.accountId, unnest(range(o.d0, l.d + 1)) AS d FROM opened o, last_day l),
day_ends AS (
    SELECT account_type, bank_acc_id, transaction_time // 86400000 AS d,
           arg_max(value, (transaction_time, value)) AS value
    FROM measure_history GROUP BY ALL
),
spans AS (
    SELECT *, lead(d) OVER (PARTITION BY account_type, bank_acc_id ORDER BY d) AS until FROM day_ends
),
held AS (SELECT DISTINCT accountId, account_type, bank_acc_id FROM owners),
totals AS (
    SELECT g.accountId, g.d,
           sum(s.value) FILTER (WHERE h.account_type = 'saving_account') AS savings,
           sum(s.value) FILTER (WHERE h.account_type = 'credit_card') AS card_debt
    FROM grid g JOIN held h USING (accountId)
    JOIN spans s ON s.account_type = h.account_type AND s.bank_acc_id = h.bank_acc_id
     AND s.d <= g.d AND (s.until IS NULL OR g.d < s.until)
    GROUP BY ALL
)
SELECT g.accountId, DATE '1970-01-01' + CAST(g.d AS INTEGER) AS day,
       CAST(coalesce(t.savings, 0) AS BIGINT) AS savings, CAST(coalesce(t.card_debt, 0) AS BIGINT) AS card_debt,
       CAST(coalesce(t.savings, 0) - coalesce(t.card_debt, 0) AS BIGINT) AS net_position
FROM grid g LEFT JOIN totals t ON t.accountId = g.accountId AND t.d = g.d
