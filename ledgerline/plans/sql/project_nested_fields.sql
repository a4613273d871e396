-- Product events with nested payload fields as columns.
SELECT 'saving_account' AS account_type, id, op, ts, data.savings_account_id AS key_value,
       data.balance AS opening, "set".balance AS value
FROM savings_events
UNION ALL
SELECT 'credit_card', id, op, ts, data.card_id, data.credit_used, "set".credit_used FROM card_events
