-- Links, unlinks, relinks and moves per month and product line.
WITH events AS (
    SELECT DISTINCT id, ts, 'saving_account' AS account_type, "set".savings_account_id AS value
    FROM account_events WHERE op = 'u' AND "set".savings_account_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT id, ts, 'credit_card', "set".card_id FROM account_events WHERE op = 'u' AND "set".card_id IS NOT NULL
),
links AS (SELECT * FROM events WHERE value <> '')
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, account_type,
       count(*) FILTER (value <> '') AS links,
       count(*) FILTER (value = '') AS unlinks,
       count(*) FILTER (value <> '' AND EXISTS (
           SELECT 1 FROM links l WHERE l.id = e.id AND l.account_type = e.account_type AND l.ts < e.ts)) AS relinks,
       count(*) FILTER (value <> '' AND EXISTS (
           SELECT 1 FROM links l WHERE l.id <> e.id AND l.account_type = e.account_type AND l.value = e.value AND l.ts < e.ts)) AS moves
FROM events e GROUP BY ALL
