-- One row per (link event, keyed create) match with the create time.
resolved AS (
    SELECT l.id AS accountId, c.id, c.ts AS ac_ts, 'saving_account' AS account_type
    FROM account_events l JOIN savings_events c
      ON l.op = 'u' AND c.op = 'c' AND l."set".savings_account_id = c.data.savings_account_id
     AND l."set".savings_account_id <> ''
    UNION ALL
    SELECT l.id, c.id, c.ts, 'credit_card'
    FROM account_events l JOIN card_events c
      ON l.op = 'u' AND c.op = 'c' AND l."set".card_id = c.data.card_id AND l."set".card_id <> ''
)
