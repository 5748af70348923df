-- Blocked accounts short of money, each with the richest other account of one of its users that has enough.
WITH quotes AS (
    SELECT atl.account_id, min(CAST(CASE WHEN osd.id IS NOT NULL THEN osd.cost ELSE psd.cost END AS DECIMAL(38,10))
                               * (1 + CAST(a.vat_rate AS DECIMAL(38,10))) * (1 + CAST(a.sale_tax_rate AS DECIMAL(38,10)))) AS cost
    FROM account_tariff_link atl
    JOIN accounts a ON a.id = atl.account_id
    JOIN services_data sd ON sd.tariff_id = atl.next_tariff_id AND sd.service_type = 3 AND sd.is_deleted = 0
    JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
    LEFT JOIN wholesale_tariffs wt ON wt.tariff_id = atl.next_tariff_id
    LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
    WHERE atl.is_deleted = 0 AND atl.tariff_id IN (497, 498, 1171)
      AND atl.next_tariff_id NOT IN (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170)
    GROUP BY 1
), short AS (
    SELECT q.account_id, a.balance + a.credit AS balance, CAST(q.cost AS DECIMAL(38,10)) AS cost,
           CAST(q.cost - (a.balance + a.credit) AS DECIMAL(38,10)) AS shortfall
    FROM quotes q JOIN accounts a ON a.id = q.account_id WHERE q.cost > a.balance + a.credit
)
SELECT s.account_id, s.balance, s.cost, s.shortfall, o.id AS covering_account_id, o.balance AS own_money, theirs.uid
FROM short s
JOIN users_accounts mine ON mine.account_id = s.account_id AND mine.is_deleted = 0
JOIN users_accounts theirs ON theirs.uid = mine.uid AND theirs.is_deleted = 0 AND theirs.account_id <> s.account_id
JOIN accounts o ON o.id = theirs.account_id AND o.balance >= s.shortfall
QUALIFY row_number() OVER (PARTITION BY s.account_id ORDER BY o.balance DESC, o.id, theirs.uid) = 1
