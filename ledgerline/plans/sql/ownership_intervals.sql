-- Time-bounded ownership of products by accounts.
WITH /*intervals*/
SELECT accountId, account_type, bank_acc_id, start_ts, end_ts FROM intervals
