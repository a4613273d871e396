-- Every measure update of every product, with the previous value per product (ts, value order).
measure_history AS (
    SELECT account_type, bank_acc_id, ts AS transaction_time, value,
           lag(value) OVER w AS previous_value,
           value - coalesce(lag(value) OVER w, 0) AS delta
    FROM (
        SELECT 'saving_account' AS account_type, id AS bank_acc_id, ts, "set".balance AS value
        FROM savings_events WHERE op = 'u' AND "set".balance IS NOT NULL
        UNION ALL
        SELECT 'credit_card', id, ts, "set".credit_used
        FROM card_events WHERE op = 'u' AND "set".credit_used IS NOT NULL
    )
    WINDOW w AS (PARTITION BY account_type, bank_acc_id ORDER BY ts, value)
)
