-- The 2024 service summary in EUR at one GBP-to-EUR rate taken on 31 December (GBP when no rate exists).
WITH s AS ({{service_summary}}),
rates AS ({{fx_rate_load}}),
points AS (
    SELECT rate_date, rate FROM (
        SELECT rate_date, rate,
               row_number() OVER (PARTITION BY rate_date ORDER BY loaded_at DESC, provider ASC) AS rn
        FROM rates WHERE from_currency = 'EUR' AND to_currency = 'GBP'
    ) WHERE rn = 1
),
eur AS (
    SELECT rate FROM points
    WHERE rate_date <= DATE '2024-12-31' AND datediff('day', rate_date, DATE '2024-12-31') <= 400
    ORDER BY rate_date DESC LIMIT 1
),
r AS (
    SELECT coalesce(max(round(1::DECIMAL(18, 10) / rate, 10)::DECIMAL(18, 10)), 1::DECIMAL(18, 10)) AS display_rate,
           CASE WHEN count(*) > 0 THEN 'EUR' ELSE 'GBP' END AS display_currency
    FROM eur
)
SELECT s.service_code, r.display_currency, r.display_rate,
       round(s.actual_revenue * r.display_rate, 4)::DECIMAL(28, 4) AS actual_revenue,
       round(s.total_attributed_cost * r.display_rate, 4)::DECIMAL(28, 4) AS total_attributed_cost,
       round(s.service_net_position * r.display_rate, 4)::DECIMAL(28, 4) AS service_net_position,
       s.analytical_margin_pct
FROM s, r
