-- Account updates that set a savings or card key.
SELECT id AS accountId, ts, "set".savings_account_id AS savings_account_id, "set".card_id AS card_id
FROM account_events
WHERE op = 'u' AND ("set".savings_account_id IS NOT NULL OR "set".card_id IS NOT NULL)
