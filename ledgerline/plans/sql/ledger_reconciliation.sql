-- Per product: ledger deltas summed against the product's last running value.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, bank_acc_id, delta_sum, last_value, delta_sum = last_value AS matches FROM (
    SELECT account_type, bank_acc_id,
           sum(balance_diff + card_used_diff) AS delta_sum,
           arg_max(value, (transaction_time, value)) AS last_value
    FROM ledger GROUP BY ALL
)
