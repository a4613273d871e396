-- Versions of each account's name, address, phone and e-mail.
WITH /*current_state*/,
ts_list AS (SELECT DISTINCT id, ts FROM applied_acc),
states AS (
    SELECT t.id, t.ts,
        (SELECT arg_max(a.p.name, (a.ts, a.received_at, a.op_rank, a.p.name)) FROM applied_acc a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.name IS NOT NULL) AS name,
        (SELECT arg_max(a.p.address, (a.ts, a.received_at, a.op_rank, a.p.address)) FROM applied_acc a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.address IS NOT NULL) AS address,
        (SELECT arg_max(a.p.phone_number, (a.ts, a.received_at, a.op_rank, a.p.phone_number)) FROM applied_acc a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.phone_number IS NOT NULL) AS phone_number,
        (SELECT arg_max(a.p.email, (a.ts, a.received_at, a.op_rank, a.p.email)) FROM applied_acc a
          WHERE a.id = t.id AND a.ts <= t.ts AND a.p.email IS NOT NULL) AS email
    FROM ts_list t
),
marked AS (
    SELECT *, lag(name) OVER w AS pn, lag(address) OVER w AS pa, lag(phone_number) OVER w AS pp,
           lag(email) OVER w AS pe, row_number() OVER w AS rn
    FROM states WINDOW w AS (PARTITION BY id ORDER BY ts)
),
starts AS (
    SELECT id, ts AS valid_from, name, address, phone_number, email FROM marked
    WHERE name IS DISTINCT FROM pn OR address IS DISTINCT FROM pa
       OR phone_number IS DISTINCT FROM pp OR email IS DISTINCT FROM pe
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       name, address, phone_number, email
FROM starts
