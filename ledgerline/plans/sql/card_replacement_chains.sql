-- Per account with card link events: owned cards in link order, and its unlinks.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
card_events_distinct AS (
    SELECT DISTINCT id, op, ts, data, "set" FROM account_events
    WHERE op = 'u' AND "set".card_id IS NOT NULL
),
per_account AS (
    SELECT id AS accountId, count(*) FILTER (WHERE "set".card_id = '') AS unlinks
    FROM card_events_distinct GROUP BY ALL
),
cards AS (
    SELECT accountId, list(bank_acc_id ORDER BY first_link_ts, bank_acc_id) AS cards
    FROM (SELECT accountId, bank_acc_id, min(link_ts) AS first_link_ts
          FROM owners WHERE account_type = 'credit_card' GROUP BY ALL)
    GROUP BY ALL
)
SELECT p.accountId, coalesce(c.cards, []::VARCHAR[]) AS cards,
       CAST(len(coalesce(c.cards, []::VARCHAR[])) AS BIGINT) AS card_count, p.unlinks
FROM per_account p LEFT JOIN cards c USING (accountId)
