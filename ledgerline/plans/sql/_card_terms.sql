-- Versions of each card's status and monthly limit (card terms history).
card_ts_list AS (SELECT DISTINCT id, ts FROM applied_crd),
card_states AS (
    SELECT t.id, t.ts,
        (SELECT arg_max(a.p.status, (a.ts, a.received_at, a.op_rank, a.p.status)) FROM applied_crd a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.status IS NOT NULL) AS status,
        (SELECT arg_max(a.p.monthly_limit, (a.ts, a.received_at, a.op_rank, a.p.monthly_limit)) FROM applied_crd a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.monthly_limit IS NOT NULL) AS monthly_limit
    FROM card_ts_list t
),
card_marked AS (
    SELECT *, lag(status) OVER w AS ps, lag(monthly_limit) OVER w AS pl
    FROM card_states WINDOW w AS (PARTITION BY id ORDER BY ts)
),
card_starts AS (
    SELECT id, ts AS valid_from, status, monthly_limit FROM card_marked
    WHERE status IS DISTINCT FROM ps OR monthly_limit IS DISTINCT FROM pl
),
card_terms AS (
    SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
           status, monthly_limit
    FROM card_starts
)
