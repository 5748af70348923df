WITH by_id AS (
  SELECT account_id, arg_max(id, id) AS hid, arg_max(tariff_id, id) AS tid
  FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206) GROUP BY account_id
), by_date AS (
  SELECT account_id, id AS hid, tariff_id AS tid FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY link_date DESC NULLS LAST, id DESC) AS rn
    FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206)) WHERE rn = 1
)
SELECT i.account_id, i.hid AS by_id_history_id, i.tid AS by_id_tariff_id, d.hid AS by_date_history_id, d.tid AS by_date_tariff_id
FROM by_id i JOIN by_date d ON d.account_id = i.account_id
WHERE i.hid <> d.hid
