-- Whole next queue after routing new payments to the domain or hosting lane.
SELECT tp.id, tp.account_id,
       CASE
         WHEN tp.is_locked = 0 AND EXISTS (SELECT 1 FROM account_tariff_link l WHERE l.account_id = tp.account_id AND l.is_deleted = 0 AND l.next_tariff_id = 940) THEN 12
         WHEN tp.is_locked = 0 AND EXISTS (SELECT 1 FROM account_tariff_link l WHERE l.account_id = tp.account_id AND l.is_deleted = 0 AND l.next_tariff_id = 941) THEN 22
         ELSE tp.is_locked
       END AS is_locked,
       tp.amount, tp.paid_at, tp.comment
FROM temp_payments tp
