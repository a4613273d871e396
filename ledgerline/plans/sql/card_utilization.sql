-- Current and peak share of the monthly limit used by every card.
WITH /*current_state*/,
/*limits*/,
state AS (
    SELECT id,
           arg_max(p.card_id, (ts, received_at, op_rank, p.card_id)) FILTER (WHERE p.card_id IS NOT NULL) AS card_id,
           arg_max(p.credit_used, (ts, received_at, op_rank, p.credit_used)) FILTER (WHERE p.credit_used IS NOT NULL) AS credit_used,
           arg_max(p.monthly_limit, (ts, received_at, op_rank, p.monthly_limit)) FILTER (WHERE p.monthly_limit IS NOT NULL) AS monthly_limit
    FROM applied_crd GROUP BY id
),
peak AS (
    SELECT bank_acc_id,
           max(CASE WHEN monthly_limit IS NULL OR monthly_limit = 0 THEN NULL
                    ELSE CAST(value AS DOUBLE) / monthly_limit END) AS peak_utilization
    FROM limit_updates GROUP BY ALL
)
SELECT s.id AS bank_acc_id, s.credit_used, s.monthly_limit,
       CASE WHEN s.monthly_limit IS NULL OR s.monthly_limit = 0 OR s.credit_used IS NULL THEN NULL
            ELSE CAST(s.credit_used AS DOUBLE) / s.monthly_limit END AS utilization,
       p.peak_utilization
FROM state s LEFT JOIN peak p ON p.bank_acc_id = s.id
WHERE s.card_id IS NOT NULL
