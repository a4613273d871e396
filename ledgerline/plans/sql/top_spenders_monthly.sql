-- The ten accounts with the most card spending per UTC month.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
spend AS (
    SELECT strftime(make_timestamp(transaction_time * 1000), '%Y-%m') AS month, accountId,
           sum(CASE WHEN card_used_diff > 0 THEN card_used_diff ELSE 0 END) AS card_spend
    FROM ledger GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, accountId, card_spend FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY card_spend DESC, accountId) AS rank
    FROM spend WHERE card_spend > 0
) WHERE rank <= 10
