-- Accounts that used the same e-mail or phone at any time, directly or through a chain.
WITH RECURSIVE /*current_state*/,
vals AS (
    SELECT id, 'email:' || lower(trim(p.email)) AS v, lower(trim(p.email)) AS raw FROM applied_acc
    UNION ALL
    SELECT id, 'phone:' || regexp_replace(p.phone_number, '[^0-9]', '', 'g'),
           regexp_replace(p.phone_number, '[^0-9]', '', 'g') FROM applied_acc
),
members AS (SELECT DISTINCT id AS node, v AS grp FROM vals WHERE raw IS NOT NULL AND raw <> ''),
/*components*/
SELECT node AS id, component AS cluster_id, component_size AS cluster_size
FROM component WHERE component_size >= 2
