-- Rows of the logs {p}acc, {p}crd and {p}sav with their payload as compact JSON.
{p}p_acc AS (
    SELECT 'account_events' AS log, id, op, ts,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p,
           CAST(data AS VARCHAR) AS d, CAST("set" AS VARCHAR) AS s, received_at
    FROM {p}acc
),
{p}p_crd AS (
    SELECT 'card_events' AS log, id, op, ts,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p,
           CAST(data AS VARCHAR) AS d, CAST("set" AS VARCHAR) AS s, received_at
    FROM {p}crd
),
{p}p_sav AS (
    SELECT 'savings_events' AS log, id, op, ts,
           CASE WHEN op = 'c' THEN data ELSE "set" END AS p,
           CAST(data AS VARCHAR) AS d, CAST("set" AS VARCHAR) AS s, received_at
    FROM {p}sav
),
{p}payloads AS (
    SELECT log, id, op, ts, d, s, received_at,
           '{' || concat_ws(',',
               CASE WHEN p.account_id IS NOT NULL THEN '"account_id":' || to_json(p.account_id) END,
               CASE WHEN p.name IS NOT NULL THEN '"name":' || to_json(p.name) END,
               CASE WHEN p.address IS NOT NULL THEN '"address":' || to_json(p.address) END,
               CASE WHEN p.phone_number IS NOT NULL THEN '"phone_number":' || to_json(p.phone_number) END,
               CASE WHEN p.email IS NOT NULL THEN '"email":' || to_json(p.email) END,
               CASE WHEN p.savings_account_id IS NOT NULL THEN '"savings_account_id":' || to_json(p.savings_account_id) END,
               CASE WHEN p.card_id IS NOT NULL THEN '"card_id":' || to_json(p.card_id) END) || '}' AS payload
    FROM {p}p_acc
    UNION ALL
    SELECT log, id, op, ts, d, s, received_at,
           '{' || concat_ws(',',
               CASE WHEN p.card_id IS NOT NULL THEN '"card_id":' || to_json(p.card_id) END,
               CASE WHEN p.card_number IS NOT NULL THEN '"card_number":' || to_json(p.card_number) END,
               CASE WHEN p.credit_used IS NOT NULL THEN '"credit_used":' || CAST(p.credit_used AS VARCHAR) END,
               CASE WHEN p.monthly_limit IS NOT NULL THEN '"monthly_limit":' || CAST(p.monthly_limit AS VARCHAR) END,
               CASE WHEN p.status IS NOT NULL THEN '"status":' || to_json(p.status) END) || '}'
    FROM {p}p_crd
    UNION ALL
    SELECT log, id, op, ts, d, s, received_at,
           '{' || concat_ws(',',
               CASE WHEN p.savings_account_id IS NOT NULL THEN '"savings_account_id":' || to_json(p.savings_account_id) END,
               CASE WHEN p.balance IS NOT NULL THEN '"balance":' || CAST(p.balance AS VARCHAR) END,
               CASE WHEN p.interest_rate_percent IS NOT NULL THEN '"interest_rate_percent":' || to_json(p.interest_rate_percent) END,
               CASE WHEN p.status IS NOT NULL THEN '"status":' || to_json(p.status) END) || '}'
    FROM {p}p_sav
)
