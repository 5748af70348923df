-- Internet lane claim: new payments become claimed (0 -> 3).
SELECT id, account_id, CASE WHEN is_locked = 0 THEN 3 ELSE is_locked END AS is_locked, amount, paid_at, comment
FROM temp_payments
