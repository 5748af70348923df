-- Profile of each billing table: rows, NULL keys, repeated keys and identical rows.
SELECT 'temp_payments' AS table_name, (SELECT COUNT(*) FROM temp_payments) AS rows,
       (SELECT COUNT(*) FROM temp_payments WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM temp_payments WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM temp_payments WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM temp_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM temp_payments)) AS identical_rows
UNION ALL
SELECT 'accounts' AS table_name, (SELECT COUNT(*) FROM accounts) AS rows,
       (SELECT COUNT(*) FROM accounts WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM accounts WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM accounts WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS identical_rows
UNION ALL
SELECT 'users_accounts' AS table_name, (SELECT COUNT(*) FROM users_accounts) AS rows,
       (SELECT COUNT(*) FROM users_accounts WHERE NOT (uid IS NOT NULL AND account_id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM users_accounts WHERE uid IS NOT NULL AND account_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT uid, account_id FROM users_accounts WHERE uid IS NOT NULL AND account_id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM users_accounts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users_accounts)) AS identical_rows
UNION ALL
SELECT 'account_tariff_link' AS table_name, (SELECT COUNT(*) FROM account_tariff_link) AS rows,
       (SELECT COUNT(*) FROM account_tariff_link WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM account_tariff_link WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM account_tariff_link WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM account_tariff_link) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM account_tariff_link)) AS identical_rows
UNION ALL
SELECT 'discount_periods' AS table_name, (SELECT COUNT(*) FROM discount_periods) AS rows,
       (SELECT COUNT(*) FROM discount_periods WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM discount_periods WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM discount_periods WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM discount_periods) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM discount_periods)) AS identical_rows
UNION ALL
SELECT 'services_data' AS table_name, (SELECT COUNT(*) FROM services_data) AS rows,
       (SELECT COUNT(*) FROM services_data WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM services_data WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM services_data WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM services_data) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM services_data)) AS identical_rows
UNION ALL
SELECT 'periodic_services_data' AS table_name, (SELECT COUNT(*) FROM periodic_services_data) AS rows,
       (SELECT COUNT(*) FROM periodic_services_data WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM periodic_services_data WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM periodic_services_data WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM periodic_services_data) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM periodic_services_data)) AS identical_rows
UNION ALL
SELECT 'wholesale_tariffs' AS table_name, (SELECT COUNT(*) FROM wholesale_tariffs) AS rows,
       (SELECT COUNT(*) FROM wholesale_tariffs WHERE NOT (tariff_id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM wholesale_tariffs WHERE tariff_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT tariff_id FROM wholesale_tariffs WHERE tariff_id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM wholesale_tariffs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wholesale_tariffs)) AS identical_rows
UNION ALL
SELECT 'once_service_data' AS table_name, (SELECT COUNT(*) FROM once_service_data) AS rows,
       (SELECT COUNT(*) FROM once_service_data WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM once_service_data WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM once_service_data WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM once_service_data) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM once_service_data)) AS identical_rows
UNION ALL
SELECT 'tariffs_flexible' AS table_name, (SELECT COUNT(*) FROM tariffs_flexible) AS rows,
       (SELECT COUNT(*) FROM tariffs_flexible WHERE NOT (tariff_id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM tariffs_flexible WHERE tariff_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT tariff_id FROM tariffs_flexible WHERE tariff_id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM tariffs_flexible) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tariffs_flexible)) AS identical_rows
UNION ALL
SELECT 'tariffs_history' AS table_name, (SELECT COUNT(*) FROM tariffs_history) AS rows,
       (SELECT COUNT(*) FROM tariffs_history WHERE NOT (id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM tariffs_history WHERE id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM tariffs_history WHERE id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM tariffs_history) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tariffs_history)) AS identical_rows
UNION ALL
SELECT 'service_links' AS table_name, (SELECT COUNT(*) FROM service_links) AS rows,
       (SELECT COUNT(*) FROM service_links WHERE NOT (slink_id IS NOT NULL)) AS null_key_rows,
       (SELECT COUNT(*) FROM service_links WHERE slink_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT slink_id FROM service_links WHERE slink_id IS NOT NULL)) AS repeated_key_rows,
       (SELECT COUNT(*) FROM service_links) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_links)) AS identical_rows
