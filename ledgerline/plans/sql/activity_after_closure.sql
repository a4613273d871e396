-- Card credit changes after the card's first CLOSED status.
WITH closed AS (
    SELECT id, min(ts) AS closed_ts FROM card_events
    WHERE op = 'u' AND "set".status = 'CLOSED' GROUP BY ALL
)
SELECT DISTINCT u.id AS bank_acc_id, c.closed_ts, u.ts AS transaction_time,
       u."set".credit_used AS credit_used
FROM card_events u JOIN closed c USING (id)
WHERE u.op = 'u' AND u."set".credit_used IS NOT NULL AND u.ts > c.closed_ts
