-- Current balance, interest rate and status of every savings account.
WITH /*current_state*/
SELECT id,
       arg_max(p.savings_account_id, (ts, received_at, op_rank, p.savings_account_id)) FILTER (WHERE p.savings_account_id IS NOT NULL) AS savings_account_id,
       arg_max(p.balance, (ts, received_at, op_rank, p.balance)) FILTER (WHERE p.balance IS NOT NULL) AS balance,
       arg_max(p.interest_rate_percent, (ts, received_at, op_rank, p.interest_rate_percent)) FILTER (WHERE p.interest_rate_percent IS NOT NULL) AS interest_rate_percent,
       arg_max(p.status, (ts, received_at, op_rank, p.status)) FILTER (WHERE p.status IS NOT NULL) AS status,
       min(ts) FILTER (WHERE op = 'c') AS created_ts,
       max(ts) AS last_ts
FROM applied_sav GROUP BY id
