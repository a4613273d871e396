-- Accounts grouped through products they own jointly, directly or through a chain.
WITH RECURSIVE acc AS (SELECT * FROM account_events),
crd AS (SELECT * FROM card_events),
sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
members AS (SELECT DISTINCT accountId AS node, account_type || ':' || bank_acc_id AS grp FROM owners),
/*components*/
SELECT node AS accountId, component AS group_id, component_size AS group_size FROM component
