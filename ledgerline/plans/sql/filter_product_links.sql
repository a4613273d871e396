-- Link events per product line.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT account_type, accountId, link_value, link_ts FROM links
