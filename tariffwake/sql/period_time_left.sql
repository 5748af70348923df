SELECT atl.id AS tariff_link_id, atl.discount_period_id,
       dp.end_date - 1796083200 AS seconds_left,
       CASE WHEN dp.end_date > 1796083200 + 432000 THEN 1 ELSE 0 END AS has_enough_time,
       dp.is_expired
FROM account_tariff_link atl JOIN discount_periods dp ON dp.id = atl.discount_period_id
WHERE atl.is_deleted = 0
