SELECT account_id, history_id, tariff_id, link_date FROM (
  SELECT account_id, id AS history_id, tariff_id, link_date,
         ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY link_date DESC NULLS LAST, id DESC) AS rn
  FROM tariffs_history WHERE tariff_id IN (188, 189, 190, 1206)
) WHERE rn = 1
