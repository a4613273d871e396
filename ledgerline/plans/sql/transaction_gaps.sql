-- Per account: transactions, first and last time, longest gap between distinct times.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
tx AS (SELECT * FROM ledger WHERE balance_diff <> 0 OR card_used_diff <> 0),
gaps AS (
    SELECT accountId, max(transaction_time - prev_t) AS max_gap_ms FROM (
        SELECT accountId, transaction_time,
               lag(transaction_time) OVER (PARTITION BY accountId ORDER BY transaction_time) AS prev_t
        FROM (SELECT DISTINCT accountId, transaction_time FROM tx)
    ) GROUP BY ALL
)
SELECT accountId, count(*) AS transactions, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time, any_value(g.max_gap_ms) AS max_gap_ms
FROM tx JOIN gaps g USING (accountId)
GROUP BY accountId
