-- Accounts without a transaction in the last 30 days of the ledger, or never.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
last_tx AS (
    SELECT accountId, max(transaction_time) AS last_transaction_time
    FROM ledger WHERE balance_diff <> 0 OR card_used_diff <> 0 GROUP BY ALL
),
opened AS (SELECT DISTINCT id AS accountId FROM account_events WHERE op = 'c')
SELECT o.accountId, l.last_transaction_time
FROM opened o LEFT JOIN last_tx l USING (accountId)
WHERE l.last_transaction_time IS NULL
   OR l.last_transaction_time < (SELECT max(transaction_time) FROM ledger) - 2592000000
