-- Bursts of card activity separated by more than 30 minutes of quiet.
WITH /*measure_history*/,
cards AS (SELECT * FROM measure_history WHERE account_type = 'credit_card'),
marked AS (
    SELECT *, CASE WHEN lag(transaction_time) OVER w IS NULL
                     OR transaction_time - lag(transaction_time) OVER w > 1800000 THEN 1 ELSE 0 END AS s
    FROM cards WINDOW w AS (PARTITION BY bank_acc_id ORDER BY transaction_time, value)
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY bank_acc_id ORDER BY transaction_time, value
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT bank_acc_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS updates, sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS spend
FROM numbered GROUP BY bank_acc_id, sid
