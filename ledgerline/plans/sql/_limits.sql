-- Each distinct card measure update with the monthly limit in force at its ts.
limit_updates AS (
    SELECT u.bank_acc_id, u.ts, u.value,
           (SELECT arg_max(a.p.monthly_limit, (a.ts, a.received_at, a.op_rank, a.p.monthly_limit))
              FROM applied_crd a WHERE a.id = u.bank_acc_id AND a.ts <= u.ts
               AND a.p.monthly_limit IS NOT NULL) AS monthly_limit
    FROM (SELECT DISTINCT id AS bank_acc_id, ts, "set".credit_used AS value FROM card_events
          WHERE op = 'u' AND "set".credit_used IS NOT NULL) u
)
