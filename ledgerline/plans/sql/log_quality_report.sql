-- Data quality counts per change log.
WITH logs AS (
    SELECT 'account_events' AS log, id, op, ts, received_at, data.account_id AS key,
           "set" IS NULL OR ("set".account_id IS NULL AND "set".name IS NULL AND "set".address IS NULL
             AND "set".phone_number IS NULL AND "set".email IS NULL AND "set".savings_account_id IS NULL
             AND "set".card_id IS NULL) AS empty_set,
           CAST(data AS VARCHAR) AS d, CAST("set" AS VARCHAR) AS s
    FROM account_events
    UNION ALL
    SELECT 'card_events', id, op, ts, received_at, data.card_id,
           "set" IS NULL OR ("set".card_id IS NULL AND "set".card_number IS NULL AND "set".credit_used IS NULL
             AND "set".monthly_limit IS NULL AND "set".status IS NULL),
           CAST(data AS VARCHAR), CAST("set" AS VARCHAR)
    FROM card_events
    UNION ALL
    SELECT 'savings_events', id, op, ts, received_at, data.savings_account_id,
           "set" IS NULL OR ("set".savings_account_id IS NULL AND "set".balance IS NULL
             AND "set".interest_rate_percent IS NULL AND "set".status IS NULL),
           CAST(data AS VARCHAR), CAST("set" AS VARCHAR)
    FROM savings_events
),
c AS (
    SELECT log,
           count(*) AS "rows",
           count(*) FILTER (WHERE op = 'c') AS creates,
           count(*) FILTER (WHERE op = 'u') AS updates,
           count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u')) AS other_ops,
           count(*) - count(DISTINCT (id, op, ts, d, s, received_at)) AS repeated_rows,
           count(*) - count(DISTINCT (id, op, ts, d, s)) AS redelivered,
           count(*) FILTER (WHERE epoch_us(received_at) // 1000 - ts > 3600000) AS late,
           count(*) FILTER (WHERE op = 'u' AND empty_set) AS empty_updates,
           count(*) FILTER (WHERE op = 'c' AND key IS NULL) AS keyless_creates
    FROM logs GROUP BY log
)
UNPIVOT c ON "rows", creates, updates, other_ops, repeated_rows, redelivered, late,
             empty_updates, keyless_creates
INTO NAME "check" VALUE "rows"
