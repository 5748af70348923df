-- Queue summary by state, NULL state as its own row.
SELECT is_locked, COUNT(*) AS rows, COUNT(DISTINCT id) AS payments, COUNT(DISTINCT account_id) AS accounts,
       MIN(paid_at) AS oldest_paid_at, MAX(id) AS newest_id
FROM temp_payments GROUP BY is_locked
