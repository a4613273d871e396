-- Daily events and distinct entities per log and op value.
WITH logs AS (
    SELECT 'account_events' AS log, id, op, ts FROM account_events
    UNION ALL SELECT 'card_events', id, op, ts FROM card_events
    UNION ALL SELECT 'savings_events', id, op, ts FROM savings_events
)
SELECT log, CAST(make_timestamp(ts * 1000) AS DATE) AS day, op,
       count(*) AS events, count(DISTINCT id) AS entities
FROM logs GROUP BY ALL
