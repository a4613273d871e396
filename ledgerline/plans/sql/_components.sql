-- Connected components over the CTE {p}members(node, grp): nodes sharing a group are joined.
-- Reachability is found by a recursive walk node -> group -> node; the component is the
-- least reachable node.
{p}reach(node, other) AS (
    SELECT node, node FROM {p}members
    UNION
    SELECT r.node, m2.node
    FROM {p}reach r JOIN {p}members m1 ON m1.node = r.other
    JOIN {p}members m2 ON m2.grp = m1.grp
),
{p}component AS (
    SELECT node, min(other) AS component, count(DISTINCT other) AS component_size
    FROM {p}reach GROUP BY node
)
