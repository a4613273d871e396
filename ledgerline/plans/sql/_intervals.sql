-- Ownership intervals: a link that matches keyed creates starts an interval per product,
-- ending at the account's next link event of that product line with a later ts.
link_rows AS (
    SELECT DISTINCT id AS accountId, 'saving_account' AS account_type,
           "set".savings_account_id AS link_value, ts
    FROM account_events WHERE op = 'u' AND "set".savings_account_id IS NOT NULL
    UNION
    SELECT DISTINCT id, 'credit_card', "set".card_id, ts
    FROM account_events WHERE op = 'u' AND "set".card_id IS NOT NULL
),
keyed AS (
    SELECT DISTINCT 'saving_account' AS account_type, data.savings_account_id AS key_value, id AS bank_acc_id
    FROM savings_events WHERE op = 'c' AND data.savings_account_id IS NOT NULL
    UNION
    SELECT DISTINCT 'credit_card', data.card_id, id
    FROM card_events WHERE op = 'c' AND data.card_id IS NOT NULL
),
intervals AS (
    SELECT DISTINCT l.accountId, l.account_type, k.bank_acc_id, l.ts AS start_ts,
           (SELECT min(n.ts) FROM link_rows n WHERE n.accountId = l.accountId
              AND n.account_type = l.account_type AND n.ts > l.ts) AS end_ts
    FROM link_rows l JOIN keyed k
      ON k.account_type = l.account_type AND k.key_value = l.link_value AND l.link_value <> ''
)
