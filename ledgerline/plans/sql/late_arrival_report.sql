-- Arrival delays per log and UTC day of event time.
WITH logs AS (
    SELECT 'account_events' AS log, ts, received_at FROM account_events
    UNION ALL SELECT 'card_events', ts, received_at FROM card_events
    UNION ALL SELECT 'savings_events', ts, received_at FROM savings_events
)
SELECT log, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS "rows",
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - ts > 3600000) AS late_rows,
       max(epoch_us(received_at) // 1000 - ts) AS max_delay_ms
FROM logs GROUP BY ALL
