-- The three logs without the events before April 2025 (UTC) that later ones make superfluous.
WITH acc AS (
    SELECT * FROM account_events
    QUALIFY ts >= 1743465600000 OR op = 'c' OR (op = 'u' AND ("set".savings_account_id IS NOT NULL OR "set".card_id IS NOT NULL OR
        ("set".account_id IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".account_id IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".name IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".name IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".address IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".address IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".phone_number IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".phone_number IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".email IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".email IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".savings_account_id IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".savings_account_id IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".card_id IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".card_id IS NOT NULL THEN ts END) OVER (PARTITION BY id))))
),
crd AS (
    SELECT * FROM card_events
    QUALIFY ts >= 1743465600000 OR op = 'c' OR (op = 'u' AND (
        ("set".card_id IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".card_id IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".card_number IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".card_number IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".credit_used IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".credit_used IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".monthly_limit IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".monthly_limit IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".status IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".status IS NOT NULL THEN ts END) OVER (PARTITION BY id))))
),
sav AS (
    SELECT * FROM savings_events
    QUALIFY ts >= 1743465600000 OR op = 'c' OR (op = 'u' AND (
        ("set".savings_account_id IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".savings_account_id IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".balance IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".balance IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".interest_rate_percent IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".interest_rate_percent IS NOT NULL THEN ts END) OVER (PARTITION BY id))
        OR ("set".status IS NOT NULL AND ts = max(CASE WHEN op = 'u' AND ts < 1743465600000 AND "set".status IS NOT NULL THEN ts END) OVER (PARTITION BY id))))
),
/*payloads*/
SELECT log, id, op, ts, payload, received_at FROM payloads
