-- Accounts by opening month, and how many of them have a movement in each month since.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
opened AS (
    SELECT id, date_trunc('month', make_timestamp(min(ts) * 1000)) AS m FROM account_events WHERE op = 'c' GROUP BY id
),
last AS (
    SELECT date_trunc('month', make_timestamp(max(ts) * 1000)) AS m
    FROM (SELECT ts FROM account_events UNION ALL SELECT ts FROM card_events UNION ALL SELECT ts FROM savings_events)
),
cohorts AS (SELECT m, count(*) AS accounts FROM opened GROUP BY m),
months AS (
    SELECT c.m, accounts, unnest(range(0, datediff('month', c.m, last.m) + 1)) AS months_since FROM cohorts c, last
),
active AS (
    SELECT o.m, datediff('month', o.m, date_trunc('month', make_timestamp(transaction_time * 1000))) AS months_since,
           count(DISTINCT accountId) AS active
    FROM ledger JOIN opened o ON accountId = o.id
    WHERE card_used_diff <> 0 OR balance_diff <> 0
    GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS cohort, months_since, accounts, coalesce(active, 0) AS active, coalesce(active, 0) / accounts AS retention
FROM months LEFT JOIN active USING (m, months_since)
