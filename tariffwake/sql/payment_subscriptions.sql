SELECT tp.id AS payment_id, tp.is_locked, tp.account_id, atl.id AS tariff_link_id, atl.tariff_id, atl.next_tariff_id, u.uid AS user_id
FROM temp_payments tp
JOIN accounts a ON a.id = tp.account_id
JOIN account_tariff_link atl ON atl.account_id = a.id AND atl.is_deleted = 0
JOIN users_accounts u ON u.account_id = a.id AND u.is_deleted = 0
