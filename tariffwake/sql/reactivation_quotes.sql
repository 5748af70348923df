-- Taxed price of each live traffic service of the target of every live,
-- allowed, blocked internet link whose account exists.
SELECT atl.id AS tariff_link_id, sd.id AS service_id, atl.account_id, atl.next_tariff_id,
       CASE WHEN osd.id IS NOT NULL THEN osd.cost ELSE psd.cost END AS base_cost,
       CAST(CAST(CASE WHEN osd.id IS NOT NULL THEN osd.cost ELSE psd.cost END AS DECIMAL(38,10))
            * (1 + CAST(a.vat_rate AS DECIMAL(38,10))) * (1 + CAST(a.sale_tax_rate AS DECIMAL(38,10))) AS DECIMAL(38,10)) AS cost
FROM account_tariff_link atl
JOIN accounts a ON a.id = atl.account_id
JOIN services_data sd ON sd.tariff_id = atl.next_tariff_id AND sd.service_type = 3 AND sd.is_deleted = 0
JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
LEFT JOIN wholesale_tariffs wt ON wt.tariff_id = atl.next_tariff_id
LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
WHERE atl.is_deleted = 0
  AND atl.tariff_id IN (497, 498, 1171)
  AND atl.next_tariff_id IS NOT NULL
  AND atl.next_tariff_id NOT IN (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170)
