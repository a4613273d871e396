-- Applied events (op c or u) of the three logs with each field's value from data or set and
-- the order key (ts, received_at, creates first); the current value of a field is the value
-- of its greatest order key among events where it is not null, the greater value on a tie.
applied_acc AS (
    SELECT id, ts, received_at, CASE WHEN op = 'c' THEN 0 ELSE 1 END AS op_rank, op,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p, data, "set"
    FROM account_events WHERE op IN ('c', 'u')
),
applied_crd AS (
    SELECT id, ts, received_at, CASE WHEN op = 'c' THEN 0 ELSE 1 END AS op_rank, op,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p
    FROM card_events WHERE op IN ('c', 'u')
),
applied_sav AS (
    SELECT id, ts, received_at, CASE WHEN op = 'c' THEN 0 ELSE 1 END AS op_rank, op,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p
    FROM savings_events WHERE op IN ('c', 'u')
)
