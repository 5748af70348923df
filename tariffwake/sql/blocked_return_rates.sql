-- Per month of the blocking: blocked internet subscribers and their next working tariff.
WITH steps AS (
    SELECT account_id, id, link_date, tariff_id IN (497, 498, 1171) AS blocked FROM tariffs_history
    WHERE link_date < TIMESTAMPTZ '2026-12-01 00:00:00+00'
      AND (tariff_id IN (497, 498, 1171)
           OR (tariff_id NOT IN (1161, 1165, 1167, 1168, 1169, 1170)
               AND tariff_id IN (SELECT tariff_id FROM services_data WHERE service_type = 3 AND is_deleted = 0)))
), marked AS (
    SELECT *, lag(blocked) OVER o AS before,
           min(CASE WHEN NOT blocked THEN link_date END) OVER (o ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
    FROM steps WINDOW o AS (PARTITION BY account_id ORDER BY link_date, id)
), away AS (
    SELECT link_date, epoch_us(back) - epoch_us(link_date) AS away FROM marked WHERE blocked AND before IS DISTINCT FROM true
)
SELECT CAST(date_trunc('month', link_date) AS DATE) AS month, count(*) AS blockings, count(away) AS returned,
       count(*) FILTER (away <= 2592000000000) AS returned_30_days, median(away) / 86400000000 AS median_days
FROM away GROUP BY 1
