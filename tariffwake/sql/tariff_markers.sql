SELECT t.tariff_id,
       COALESCE(osd.id, 0) AS once_service_id,
       osd.cost AS once_cost,
       COALESCE(tf.tariff_id, 0) AS flexible_tariff
FROM (SELECT DISTINCT tariff_id FROM services_data) t
LEFT JOIN wholesale_tariffs wt ON wt.tariff_id = t.tariff_id
LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
LEFT JOIN tariffs_flexible tf ON tf.tariff_id = t.tariff_id
