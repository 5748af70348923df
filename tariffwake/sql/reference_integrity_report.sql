-- Rows of each foreign reference that point at nothing; NULLs (and 0 successors) are not references.
SELECT 'temp_payments.account_id' AS child, 'accounts.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_rows,
       COUNT(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_values
FROM temp_payments c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'users_accounts.account_id' AS child, 'accounts.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_rows,
       COUNT(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_values
FROM users_accounts c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'account_tariff_link.account_id' AS child, 'accounts.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_rows,
       COUNT(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_values
FROM account_tariff_link c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'tariffs_history.account_id' AS child, 'accounts.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_rows,
       COUNT(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_values
FROM tariffs_history c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'service_links.account_id' AS child, 'accounts.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_rows,
       COUNT(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.id = c.account_id)) AS orphan_values
FROM service_links c WHERE c.account_id IS NOT NULL
UNION ALL
SELECT 'account_tariff_link.discount_period_id' AS child, 'discount_periods.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM discount_periods x WHERE x.id = c.discount_period_id)) AS orphan_rows,
       COUNT(DISTINCT c.discount_period_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM discount_periods x WHERE x.id = c.discount_period_id)) AS orphan_values
FROM account_tariff_link c WHERE c.discount_period_id IS NOT NULL
UNION ALL
SELECT 'discount_periods.next_discount_period_id' AS child, 'discount_periods.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM discount_periods x WHERE x.id = c.next_discount_period_id)) AS orphan_rows,
       COUNT(DISTINCT c.next_discount_period_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM discount_periods x WHERE x.id = c.next_discount_period_id)) AS orphan_values
FROM discount_periods c WHERE c.next_discount_period_id IS NOT NULL AND c.next_discount_period_id <> 0
UNION ALL
SELECT 'account_tariff_link.next_tariff_id' AS child, 'services_data.tariff_id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.tariff_id = c.next_tariff_id)) AS orphan_rows,
       COUNT(DISTINCT c.next_tariff_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.tariff_id = c.next_tariff_id)) AS orphan_values
FROM account_tariff_link c WHERE c.next_tariff_id IS NOT NULL
UNION ALL
SELECT 'tariffs_flexible.tariff_id' AS child, 'services_data.tariff_id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.tariff_id = c.tariff_id)) AS orphan_rows,
       COUNT(DISTINCT c.tariff_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.tariff_id = c.tariff_id)) AS orphan_values
FROM tariffs_flexible c WHERE c.tariff_id IS NOT NULL
UNION ALL
SELECT 'periodic_services_data.id' AS child, 'services_data.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.id = c.id)) AS orphan_rows,
       COUNT(DISTINCT c.id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM services_data x WHERE x.id = c.id)) AS orphan_values
FROM periodic_services_data c WHERE c.id IS NOT NULL
UNION ALL
SELECT 'wholesale_tariffs.once_service_id' AS child, 'once_service_data.id' AS parent, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM once_service_data x WHERE x.id = c.once_service_id)) AS orphan_rows,
       COUNT(DISTINCT c.once_service_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM once_service_data x WHERE x.id = c.once_service_id)) AS orphan_values
FROM wholesale_tariffs c WHERE c.once_service_id IS NOT NULL
