-- Accounts with three or more payments that arrived at least 48 hours late, being half or more of all.
WITH arrived AS (
    SELECT entry_id, channel, paid_at, delivered_at FROM payment_deliveries
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at, delivery_id) = 1
), payments AS (
    SELECT l.account_id, a.channel, epoch_us(a.delivered_at) - epoch_us(a.paid_at) AS delay
    FROM account_ledger l JOIN arrived a USING (entry_id)
    WHERE l.kind = 'payment' AND a.paid_at IS NOT NULL AND l.account_id IN (SELECT id FROM accounts)
), channels AS (
    SELECT account_id, channel FROM payments WHERE delay >= 172800000000 GROUP BY account_id, channel
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, channel) = 1
)
SELECT account_id, count(*) AS payments, count(*) FILTER (delay >= 172800000000) AS late_payments,
       median(delay) FILTER (delay >= 172800000000) / 3600000000 AS typical_delay_hours, any_value(c.channel) AS late_channel
FROM payments JOIN channels c USING (account_id)
GROUP BY account_id
HAVING late_payments >= 3 AND 2 * late_payments >= count(*)
