-- How often each account changed its phone, address and e-mail.
SELECT id, count("set".phone_number) AS phone_changes, count("set".address) AS address_changes,
       count("set".email) AS email_changes
FROM (SELECT DISTINCT id, op, ts, data, "set" FROM account_events WHERE op = 'u')
GROUP BY id
