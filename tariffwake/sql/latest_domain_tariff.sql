SELECT th.account_id, th.id AS history_id, th.tariff_id, th.link_date
FROM tariffs_history th
JOIN (SELECT account_id, MAX(id) AS id FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206) GROUP BY account_id) m ON m.id = th.id
