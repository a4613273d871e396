-- Cards per status at the end of every UTC day of the card log.
WITH /*current_state*/,
/*card_terms*/,
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(
        (SELECT CAST(min(make_timestamp(ts * 1000)) AS DATE) FROM card_events),
        (SELECT CAST(max(make_timestamp(ts * 1000)) AS DATE) FROM card_events) + INTERVAL 1 DAY,
        INTERVAL 1 DAY) AS r(d)
),
at_midnight AS (
    SELECT day, (epoch_us(CAST(day AS TIMESTAMP)) // 1000) + 86400000 AS m FROM days
)
SELECT a.day, v.status, count(DISTINCT v.id) AS cards
FROM at_midnight a JOIN card_terms v
  ON v.valid_from < a.m AND (v.valid_to IS NULL OR v.valid_to >= a.m)
WHERE v.status IS NOT NULL
GROUP BY ALL
