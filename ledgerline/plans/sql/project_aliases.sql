-- Resolved links of both lines.
WITH /*resolved*/
SELECT accountId, id, ac_ts, account_type FROM resolved
