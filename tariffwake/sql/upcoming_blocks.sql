-- Accounts whose money is less than the next period of their working links costs that end within five days.
WITH due AS (
    SELECT atl.id, atl.account_id, dp.end_date,
           min(CAST(CAST(CASE WHEN osd.id IS NOT NULL THEN osd.cost ELSE psd.cost END AS DECIMAL(38,10))
                    * (1 + CAST(a.vat_rate AS DECIMAL(38,10))) * (1 + CAST(a.sale_tax_rate AS DECIMAL(38,10))) AS DECIMAL(38,10))) AS cost
    FROM account_tariff_link atl
    JOIN accounts a ON a.id = atl.account_id
    JOIN discount_periods dp ON dp.id = atl.discount_period_id AND dp.end_date > 1796083200 AND dp.end_date <= 1796083200 + 432000
    JOIN services_data sd ON sd.tariff_id = atl.next_tariff_id AND sd.service_type = 3 AND sd.is_deleted = 0
    JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
    LEFT JOIN wholesale_tariffs wt ON wt.tariff_id = atl.next_tariff_id
    LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
    WHERE atl.is_deleted = 0 AND atl.tariff_id NOT IN (497, 498, 1171)
      AND atl.next_tariff_id NOT IN (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170)
    GROUP BY 1, 2, 3
)
SELECT d.account_id, count(*) AS links, to_timestamp(min(d.end_date)) AS first_end, any_value(a.balance + a.credit) AS balance,
       CAST(sum(d.cost) AS DECIMAL(38,10)) AS due, CAST(sum(d.cost) - any_value(a.balance + a.credit) AS DECIMAL(38,10)) AS shortfall
FROM due d JOIN accounts a ON a.id = d.account_id
WHERE d.cost IS NOT NULL
GROUP BY d.account_id
HAVING sum(d.cost) > any_value(a.balance + a.credit)
