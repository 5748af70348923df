-- 13 -> 14 for all payments of accounts with an affordable domain candidate (payments 12 or 13 as given).
WITH paying AS (
  SELECT account_id, MIN(id) AS first_payment_id FROM temp_payments WHERE is_locked IN (12, 13) GROUP BY account_id
), last_domain AS (
  SELECT account_id, arg_max(tariff_id, id) AS tariff_id FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206) GROUP BY account_id
), funded AS (
  SELECT DISTINCT a.id AS account_id
  FROM paying p
  JOIN accounts a ON a.id = p.account_id
  JOIN account_tariff_link atl ON atl.account_id = a.id AND atl.is_deleted = 0 AND atl.tariff_id = 940
  JOIN users_accounts u ON u.account_id = a.id AND u.is_deleted = 0
  JOIN last_domain ld ON ld.account_id = a.id
  JOIN services_data sd ON sd.tariff_id = ld.tariff_id AND sd.is_deleted = 0
  JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
  WHERE a.balance + a.credit >= psd.cost
)
SELECT id, account_id,
       CASE WHEN is_locked = 13 AND account_id IN (SELECT account_id FROM funded) THEN 14 ELSE is_locked END AS is_locked,
       amount, paid_at, comment
FROM temp_payments
