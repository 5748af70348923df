SELECT f.account_id, f.link_id, atl.discount_period_id
FROM (SELECT account_id, MIN(id) AS link_id FROM account_tariff_link WHERE is_deleted = 0 GROUP BY account_id) f
JOIN account_tariff_link atl ON atl.id = f.link_id
