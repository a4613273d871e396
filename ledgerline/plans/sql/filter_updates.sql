-- Update events of the three logs.
SELECT 'account_events' AS log, id, op, ts, received_at FROM account_events WHERE op = 'u'
UNION ALL SELECT 'card_events', id, op, ts, received_at FROM card_events WHERE op = 'u'
UNION ALL SELECT 'savings_events', id, op, ts, received_at FROM savings_events WHERE op = 'u'
