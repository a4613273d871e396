-- Card credit updates above the monthly limit in force.
WITH /*current_state*/,
/*limits*/
SELECT bank_acc_id, ts AS transaction_time, value AS credit_used, monthly_limit
FROM limit_updates WHERE monthly_limit IS NOT NULL AND value > monthly_limit
