-- Queue left by one cycle: survivors of the hosting purge.
WITH flags AS (
  SELECT account_id,
         COALESCE(bool_or(next_tariff_id = 940), FALSE) AS dom,
         COALESCE(bool_or(next_tariff_id = 941), FALSE) AS host
  FROM account_tariff_link WHERE is_deleted = 0 GROUP BY account_id
), q1 AS (
  -- after routing and the internet claim
  SELECT tp.*, COALESCE(f.dom, FALSE) AS dom, COALESCE(f.host, FALSE) AS host,
         CASE WHEN tp.is_locked = 0 AND f.dom THEN 12
              WHEN tp.is_locked = 0 AND f.host THEN 22
              WHEN tp.is_locked = 0 THEN 3
              ELSE tp.is_locked END AS s1
  FROM temp_payments tp LEFT JOIN flags f ON f.account_id = tp.account_id
),
dcand AS (
  SELECT u.uid AS user_id, a.id AS account_id, atl.id AS tariff_link_id, h.tariff_id AS next_tariff_id,
         CAST(a.balance + a.credit AS DECIMAL(19,2)) AS balance, psd.cost, atl.discount_period_id,
         MIN(q.id) AS first_payment_id
  FROM q1 q
  JOIN accounts a ON a.id = q.account_id
  JOIN account_tariff_link atl ON atl.account_id = a.id AND atl.is_deleted = 0 AND atl.tariff_id = 940
  JOIN users_accounts u ON u.account_id = a.id AND u.is_deleted = 0
  JOIN (SELECT account_id, arg_max(tariff_id, id) AS tariff_id FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206) GROUP BY account_id) h ON h.account_id = a.id
  JOIN services_data sd ON sd.tariff_id = h.tariff_id AND sd.is_deleted = 0
  JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
  WHERE q.s1 IN (12, 13)
  GROUP BY ALL
),
funded AS (
  SELECT DISTINCT account_id FROM dcand WHERE balance >= cost
), q2 AS (
  -- after the domain run: funded 13 become 14, other 13 are deleted, 14 go to hosting where owed
  SELECT q.*,
         CASE WHEN q.s1 IN (12, 13) AND q.account_id IN (SELECT account_id FROM funded) THEN (CASE WHEN q.host THEN 22 ELSE 14 END)
              WHEN q.s1 IN (12, 13) THEN NULL
              WHEN q.s1 = 14 AND q.host THEN 22
              ELSE q.s1 END AS s2
  FROM q1 q WHERE q.s1 IS DISTINCT FROM 3
)
SELECT id, account_id, CAST(s2 AS INTEGER) AS is_locked, amount, paid_at, comment FROM q2
WHERE (s2 IS NOT NULL AND s2 NOT IN (22, 23)) OR (s1 IS NULL)
