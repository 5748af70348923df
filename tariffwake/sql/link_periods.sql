SELECT atl.id AS tariff_link_id, atl.account_id, atl.discount_period_id, dp.static_id, dp.end_date, dp.is_expired, dp.next_discount_period_id
FROM account_tariff_link atl JOIN discount_periods dp ON dp.id = atl.discount_period_id
WHERE atl.is_deleted = 0
