SELECT atl.id AS tariff_link_id,
       CASE WHEN atl.tariff_id IN (497, 498, 1171) THEN 'internet' WHEN atl.tariff_id = 940 THEN 'domain' ELSE 'hosting' END AS lane,
       atl.account_id, atl.tariff_id, atl.next_tariff_id, atl.discount_period_id,
       CASE WHEN atl.tariff_id IN (497, 498, 1171)
            THEN COALESCE(atl.next_tariff_id NOT IN (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170), FALSE)
       END AS target_allowed,
       (SELECT COUNT(DISTINCT tp.id) FROM temp_payments tp WHERE tp.account_id = atl.account_id AND tp.is_locked = 0) AS pending_payments
FROM account_tariff_link atl
WHERE atl.is_deleted = 0 AND atl.tariff_id IN (497, 498, 1171, 940, 941)
