-- Accounts that share contact details merged into one customer each, with products and totals.
WITH RECURSIVE /*current_state*/,
acc AS (SELECT * FROM account_events),
crd AS (SELECT * FROM card_events),
sav AS (SELECT * FROM savings_events),
/*ledger_rows*/,
vals AS (
    SELECT id, 'email:' || lower(trim(p.email)) AS v, lower(trim(p.email)) AS raw FROM applied_acc
    UNION ALL
    SELECT id, 'phone:' || regexp_replace(p.phone_number, '[^0-9]', '', 'g'),
           regexp_replace(p.phone_number, '[^0-9]', '', 'g') FROM applied_acc
),
members AS (SELECT DISTINCT id AS node, v AS grp FROM vals WHERE raw IS NOT NULL AND raw <> ''),
/*components*/,
customer AS (
    SELECT DISTINCT a.id, coalesce(c.component, a.id) AS customer_id
    FROM applied_acc a LEFT JOIN component c ON c.node = a.id
),
merged AS (SELECT c.customer_id, a.* FROM applied_acc a JOIN customer c USING (id)),
profile AS (
    SELECT customer_id, list_sort(list(DISTINCT id)) AS account_ids,
           arg_max(p.name, (ts, received_at, op_rank, p.name)) FILTER (WHERE p.name IS NOT NULL) AS name,
           arg_max(p.address, (ts, received_at, op_rank, p.address)) FILTER (WHERE p.address IS NOT NULL) AS address,
           arg_max(p.phone_number, (ts, received_at, op_rank, p.phone_number)) FILTER (WHERE p.phone_number IS NOT NULL) AS phone_number,
           arg_max(p.email, (ts, received_at, op_rank, p.email)) FILTER (WHERE p.email IS NOT NULL) AS email
    FROM merged GROUP BY customer_id
),
current_value AS (
    SELECT 'saving_account' AS account_type, id,
           arg_max(p.balance, (ts, received_at, op_rank, p.balance)) FILTER (WHERE p.balance IS NOT NULL) AS value
    FROM applied_sav GROUP BY id
    UNION ALL
    SELECT 'credit_card', id,
           arg_max(p.credit_used, (ts, received_at, op_rank, p.credit_used)) FILTER (WHERE p.credit_used IS NOT NULL)
    FROM applied_crd GROUP BY id
),
held AS (
    SELECT DISTINCT c.customer_id, o.account_type, o.bank_acc_id FROM owners o JOIN customer c ON c.id = o.accountId
),
totals AS (
    SELECT h.customer_id,
           count(*) FILTER (WHERE h.account_type = 'saving_account') AS savings_products,
           count(*) FILTER (WHERE h.account_type = 'credit_card') AS cards,
           sum(v.value) FILTER (WHERE h.account_type = 'saving_account') AS total_balance,
           sum(v.value) FILTER (WHERE h.account_type = 'credit_card') AS total_credit_used
    FROM held h LEFT JOIN current_value v ON v.id = h.bank_acc_id AND v.account_type = h.account_type
    GROUP BY ALL
)
SELECT p.customer_id, p.account_ids, p.name, p.address, p.phone_number, p.email,
       coalesce(t.savings_products, 0) AS savings_products, coalesce(t.cards, 0) AS cards,
       CAST(t.total_balance AS BIGINT) AS total_balance, CAST(t.total_credit_used AS BIGINT) AS total_credit_used
FROM profile p LEFT JOIN totals t USING (customer_id)
