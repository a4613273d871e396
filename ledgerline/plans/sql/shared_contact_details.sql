-- E-mails and phone numbers currently shared by several accounts, after normalising.
WITH /*current_state*/,
state AS (
    SELECT id,
           arg_max(p.phone_number, (ts, received_at, op_rank, p.phone_number)) FILTER (WHERE p.phone_number IS NOT NULL) AS phone_number,
           arg_max(p.email, (ts, received_at, op_rank, p.email)) FILTER (WHERE p.email IS NOT NULL) AS email
    FROM applied_acc GROUP BY id
),
vals AS (
    SELECT id, 'email' AS kind, lower(trim(email)) AS value FROM state
    UNION ALL
    SELECT id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM state
)
SELECT kind, value, count(DISTINCT id) AS accounts, list(DISTINCT id ORDER BY id) AS account_ids
FROM vals WHERE value IS NOT NULL AND value <> ''
GROUP BY ALL HAVING count(DISTINCT id) >= 2
