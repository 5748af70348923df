-- Affordable domain candidates become domain records; the link keeps its own period.
SELECT 'domain' AS kind, user_id, account_id, discount_period_id, tariff_link_id, next_tariff_id AS tariff_current,
       first_payment_id, balance, CAST(cost AS DECIMAL(38,10)) AS cost
FROM (
WITH paying AS (
  SELECT account_id, MIN(id) AS first_payment_id FROM temp_payments WHERE is_locked IN (12, 13) GROUP BY account_id
), last_domain AS (
  SELECT account_id, arg_max(tariff_id, id) AS tariff_id FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206) GROUP BY account_id
)
SELECT u.uid AS user_id, a.id AS account_id, atl.id AS tariff_link_id, ld.tariff_id AS next_tariff_id,
       CAST(a.balance + a.credit AS DECIMAL(19,2)) AS balance, psd.cost,
       MIN(p.first_payment_id) AS first_payment_id, atl.discount_period_id,
       COALESCE(CAST(a.balance + a.credit AS DECIMAL(19,2)) >= psd.cost, FALSE) AS affordable
FROM paying p
JOIN accounts a ON a.id = p.account_id
JOIN account_tariff_link atl ON atl.account_id = a.id AND atl.is_deleted = 0 AND atl.tariff_id = 940
JOIN users_accounts u ON u.account_id = a.id AND u.is_deleted = 0
JOIN last_domain ld ON ld.account_id = a.id
JOIN services_data sd ON sd.tariff_id = ld.tariff_id AND sd.is_deleted = 0
JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
GROUP BY ALL

) c WHERE affordable
