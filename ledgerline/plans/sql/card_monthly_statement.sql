-- Monthly statement per card: opening and closing credit used, spending and repayments.
WITH /*measure_history*/,
m AS (
    SELECT bank_acc_id, strftime(make_timestamp(transaction_time * 1000), '%Y-%m') AS month,
           arg_max(value, (transaction_time, value)) AS closing,
           sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS spend,
           sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS repaid,
           count(*) AS updates
    FROM measure_history WHERE account_type = 'credit_card' GROUP BY ALL
)
SELECT bank_acc_id, month, lag(closing) OVER (PARTITION BY bank_acc_id ORDER BY month) AS opening,
       closing, spend, repaid, updates
FROM m
