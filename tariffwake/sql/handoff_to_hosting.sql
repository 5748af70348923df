SELECT id, account_id,
       CASE WHEN is_locked = 14 AND account_id IN (SELECT account_id FROM account_tariff_link WHERE is_deleted = 0 AND next_tariff_id = 941) THEN 22
            ELSE is_locked END AS is_locked,
       amount, paid_at, comment
FROM temp_payments
