-- Internet lane purge: every row except state 3; NULL states stay.
SELECT id, account_id, is_locked, amount, paid_at, comment
FROM temp_payments
WHERE is_locked IS DISTINCT FROM 3
