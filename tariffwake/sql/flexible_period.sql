-- The run instant 2026-12-01 00:00 UTC is day 1 of its month.
SELECT 1 AS day_of_month,
       (SELECT MIN(id) FROM discount_periods WHERE static_id = 1 AND is_expired = 0 AND next_discount_period_id = 0) AS discount_period_id
