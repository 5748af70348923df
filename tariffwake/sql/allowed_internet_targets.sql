SELECT id AS tariff_link_id, account_id, tariff_id, next_tariff_id,
       CASE WHEN next_tariff_id IS NULL THEN 'null_target'
            WHEN next_tariff_id IN (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170) THEN 'excluded'
            ELSE 'allowed' END AS status
FROM account_tariff_link
WHERE is_deleted = 0 AND tariff_id IN (497, 498, 1171)
