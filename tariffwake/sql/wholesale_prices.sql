SELECT wt.tariff_id, wt.once_service_id, osd.cost AS once_cost
FROM wholesale_tariffs wt LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
