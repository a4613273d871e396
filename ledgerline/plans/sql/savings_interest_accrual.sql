-- Interest per savings account and UTC month from end-of-day balances and the rate in force.
WITH /*current_state*/,
/*measure_history*/,
sav AS (SELECT * FROM measure_history WHERE account_type = 'saving_account'),
last_day AS (SELECT CAST(max(make_timestamp(ts * 1000)) AS DATE) AS d FROM savings_events),
firsts AS (SELECT bank_acc_id, CAST(min(make_timestamp(transaction_time * 1000)) AS DATE) AS d0
           FROM sav GROUP BY ALL),
grid AS (
    SELECT f.bank_acc_id, CAST(g.d AS DATE) AS day,
           (epoch_us(CAST(CAST(g.d AS DATE) AS TIMESTAMP)) // 1000) + 86400000 AS m
    FROM firsts f, last_day l, range(f.d0, l.d + INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
),
daily AS (
    SELECT g.bank_acc_id, g.day,
           (SELECT arg_max(s.value, (s.transaction_time, s.value)) FROM sav s
             WHERE s.bank_acc_id = g.bank_acc_id AND s.transaction_time < g.m) AS balance,
           (SELECT arg_max(a.p.interest_rate_percent, (a.ts, a.received_at, a.op_rank, a.p.interest_rate_percent))
              FROM applied_sav a WHERE a.id = g.bank_acc_id AND a.ts < g.m
               AND a.p.interest_rate_percent IS NOT NULL) AS rate
    FROM grid g
)
SELECT bank_acc_id, strftime(day, '%Y-%m') AS month,
       sum(CASE WHEN balance > 0 AND rate IS NOT NULL THEN balance * rate / 100.0 / 365.0 ELSE 0.0 END)
           AS interest
FROM daily GROUP BY ALL
