-- Current profile of every account.
WITH /*current_state*/
SELECT id,
       arg_max(p.account_id, (ts, received_at, op_rank, p.account_id)) FILTER (WHERE p.account_id IS NOT NULL) AS account_id,
       arg_max(p.name, (ts, received_at, op_rank, p.name)) FILTER (WHERE p.name IS NOT NULL) AS name,
       arg_max(p.address, (ts, received_at, op_rank, p.address)) FILTER (WHERE p.address IS NOT NULL) AS address,
       arg_max(p.phone_number, (ts, received_at, op_rank, p.phone_number)) FILTER (WHERE p.phone_number IS NOT NULL) AS phone_number,
       arg_max(p.email, (ts, received_at, op_rank, p.email)) FILTER (WHERE p.email IS NOT NULL) AS email,
       arg_max(p.savings_account_id, (ts, received_at, op_rank, p.savings_account_id)) FILTER (WHERE p.savings_account_id IS NOT NULL) AS savings_account_id,
       arg_max(p.card_id, (ts, received_at, op_rank, p.card_id)) FILTER (WHERE p.card_id IS NOT NULL) AS card_id,
       min(ts) FILTER (WHERE op = 'c') AS created_ts,
       max(ts) AS last_ts,
       count(DISTINCT (op, ts, CAST(data AS VARCHAR), CAST("set" AS VARCHAR))) AS events
FROM applied_acc GROUP BY id
