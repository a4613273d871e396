-- Profile, savings account and card of every account, looked up at each moment at which one of them changes.
WITH /*current_state*/,
/*intervals*/,
moments AS (
    SELECT id AS accountId, ts FROM applied_acc
    UNION
    SELECT i.accountId, s.ts FROM intervals i JOIN applied_sav s
      ON i.account_type = 'saving_account' AND s.id = i.bank_acc_id AND s.ts >= i.start_ts AND (i.end_ts IS NULL OR s.ts < i.end_ts)
    UNION
    SELECT i.accountId, c.ts FROM intervals i JOIN applied_crd c
      ON i.account_type = 'credit_card' AND c.id = i.bank_acc_id AND c.ts >= i.start_ts AND (i.end_ts IS NULL OR c.ts < i.end_ts)
),
holding AS (
    SELECT m.accountId, m.ts,
           min(i.bank_acc_id) FILTER (WHERE i.account_type = 'saving_account') AS savings_record_id,
           min(i.bank_acc_id) FILTER (WHERE i.account_type = 'credit_card') AS card_record_id
    FROM moments m LEFT JOIN intervals i
      ON i.accountId = m.accountId AND i.start_ts <= m.ts AND (i.end_ts IS NULL OR i.end_ts > m.ts)
    GROUP BY ALL
),
shown AS (
    SELECT h.accountId, h.ts, h.savings_record_id, h.card_record_id,
        (SELECT arg_max(a.p.name, (a.ts, a.received_at, a.op_rank, a.p.name)) FROM applied_acc a
          WHERE a.id = h.accountId AND a.ts <= h.ts AND a.p.name IS NOT NULL) AS name,
        (SELECT arg_max(a.p.address, (a.ts, a.received_at, a.op_rank, a.p.address)) FROM applied_acc a
          WHERE a.id = h.accountId AND a.ts <= h.ts AND a.p.address IS NOT NULL) AS address,
        (SELECT arg_max(a.p.phone_number, (a.ts, a.received_at, a.op_rank, a.p.phone_number)) FROM applied_acc a
          WHERE a.id = h.accountId AND a.ts <= h.ts AND a.p.phone_number IS NOT NULL) AS phone_number,
        (SELECT arg_max(a.p.email, (a.ts, a.received_at, a.op_rank, a.p.email)) FROM applied_acc a
          WHERE a.id = h.accountId AND a.ts <= h.ts AND a.p.email IS NOT NULL) AS email,
        (SELECT arg_max(a.p.balance, (a.ts, a.received_at, a.op_rank, a.p.balance)) FROM applied_sav a
          WHERE a.id = h.savings_record_id AND a.ts <= h.ts AND a.p.balance IS NOT NULL) AS balance,
        (SELECT arg_max(a.p.interest_rate_percent, (a.ts, a.received_at, a.op_rank, a.p.interest_rate_percent)) FROM applied_sav a
          WHERE a.id = h.savings_record_id AND a.ts <= h.ts AND a.p.interest_rate_percent IS NOT NULL) AS interest_rate_percent,
        (SELECT arg_max(a.p.status, (a.ts, a.received_at, a.op_rank, a.p.status)) FROM applied_sav a
          WHERE a.id = h.savings_record_id AND a.ts <= h.ts AND a.p.status IS NOT NULL) AS savings_status,
        (SELECT arg_max(a.p.credit_used, (a.ts, a.received_at, a.op_rank, a.p.credit_used)) FROM applied_crd a
          WHERE a.id = h.card_record_id AND a.ts <= h.ts AND a.p.credit_used IS NOT NULL) AS credit_used,
        (SELECT arg_max(a.p.monthly_limit, (a.ts, a.received_at, a.op_rank, a.p.monthly_limit)) FROM applied_crd a
          WHERE a.id = h.card_record_id AND a.ts <= h.ts AND a.p.monthly_limit IS NOT NULL) AS monthly_limit,
        (SELECT arg_max(a.p.status, (a.ts, a.received_at, a.op_rank, a.p.status)) FROM applied_crd a
          WHERE a.id = h.card_record_id AND a.ts <= h.ts AND a.p.status IS NOT NULL) AS card_status
    FROM holding h
),
packed AS (
    SELECT accountId, ts, {'v': [CAST(name AS VARCHAR), CAST(address AS VARCHAR), CAST(phone_number AS VARCHAR), CAST(email AS VARCHAR), CAST(savings_record_id AS VARCHAR), CAST(balance AS VARCHAR), CAST(interest_rate_percent AS VARCHAR), CAST(savings_status AS VARCHAR), CAST(card_record_id AS VARCHAR), CAST(credit_used AS VARCHAR), CAST(monthly_limit AS VARCHAR), CAST(card_status AS VARCHAR)]} AS v, * EXCLUDE (accountId, ts)
    FROM shown
),
starts AS (
    SELECT * FROM (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n FROM packed WINDOW w AS (PARTITION BY accountId ORDER BY ts))
    WHERE n = 1 OR v IS DISTINCT FROM before
)
SELECT accountId, ts AS valid_from, lead(ts) OVER (PARTITION BY accountId ORDER BY ts) AS valid_to,
       name, address, phone_number, email, savings_record_id, balance, interest_rate_percent, savings_status,
           card_record_id, credit_used, monthly_limit, card_status
FROM starts
