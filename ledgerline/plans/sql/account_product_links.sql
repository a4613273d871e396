-- Who owns what: link events matched to keyed creates, with the match count and link times.
WITH acc AS (SELECT * FROM account_events),
     crd AS (SELECT * FROM card_events),
     sav AS (SELECT * FROM savings_events),
/*ledger_rows*/
SELECT accountId, account_type, bank_acc_id, count(*) AS matches,
       min(link_ts) AS first_link_ts, max(link_ts) AS last_link_ts
FROM owners GROUP BY ALL
