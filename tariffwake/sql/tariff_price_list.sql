SELECT sd.id AS service_id, sd.tariff_id, sd.service_type, sd.link_by_default, psd.cost
FROM services_data sd
JOIN periodic_services_data psd ON psd.id = sd.id
WHERE sd.is_deleted = 0 AND psd.is_deleted = 0
