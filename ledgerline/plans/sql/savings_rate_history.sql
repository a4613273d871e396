-- Versions of each savings account's interest rate and status.
WITH /*current_state*/,
ts_list AS (SELECT DISTINCT id, ts FROM applied_sav),
states AS (
    SELECT t.id, t.ts,
        (SELECT arg_max(a.p.interest_rate_percent, (a.ts, a.received_at, a.op_rank, a.p.interest_rate_percent))
           FROM applied_sav a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.interest_rate_percent IS NOT NULL) AS interest_rate_percent,
        (SELECT arg_max(a.p.status, (a.ts, a.received_at, a.op_rank, a.p.status)) FROM applied_sav a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.status IS NOT NULL) AS status
    FROM ts_list t
),
marked AS (
    SELECT *, lag(interest_rate_percent) OVER w AS pr, lag(status) OVER w AS ps
    FROM states WINDOW w AS (PARTITION BY id ORDER BY ts)
),
starts AS (
    SELECT id, ts AS valid_from, interest_rate_percent, status FROM marked
    WHERE interest_rate_percent IS DISTINCT FROM pr OR status IS DISTINCT FROM ps
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       interest_rate_percent, status
FROM starts
