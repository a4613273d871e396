-- Resolved card links.
WITH /*resolved*/
SELECT accountId, id, ac_ts FROM resolved WHERE account_type = 'credit_card'
