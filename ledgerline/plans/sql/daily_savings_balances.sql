-- End-of-day balance of every savings account from its first balance update to the end.
WITH /*measure_history*/,
sav AS (SELECT * FROM measure_history WHERE account_type = 'saving_account'),
last_day AS (SELECT CAST(max(make_timestamp(ts * 1000)) AS DATE) AS d FROM savings_events),
firsts AS (SELECT bank_acc_id, CAST(min(make_timestamp(transaction_time * 1000)) AS DATE) AS d0
           FROM sav GROUP BY ALL),
grid AS (
    SELECT f.bank_acc_id, CAST(g.d AS DATE) AS day
    FROM firsts f, last_day l, range(f.d0, l.d + INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
)
SELECT g.bank_acc_id, g.day,
       (SELECT arg_max(s.value, (s.transaction_time, s.value)) FROM sav s
         WHERE s.bank_acc_id = g.bank_acc_id
           AND s.transaction_time < (epoch_us(CAST(g.day AS TIMESTAMP)) // 1000) + 86400000) AS balance
FROM grid g
