-- Distinct queue rows with at least one problem, and how many copies arrived.
WITH d AS (
  SELECT id, account_id, is_locked, amount, paid_at, comment, COUNT(*) AS copies FROM temp_payments GROUP BY ALL
), r AS (
  SELECT d.*, list_filter([
      CASE WHEN account_id IS NULL THEN 'no_account' END,
      CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts) THEN 'unknown_account' END,
      CASE WHEN is_locked IS NULL OR is_locked NOT IN (0, 3, 12, 13, 14, 22, 23) THEN 'unknown_state' END,
      CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT id, account_id, is_locked, paid_at, copies, reasons FROM r WHERE len(reasons) > 0
