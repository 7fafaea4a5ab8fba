-- Each centre's 2024 total cost, period count, mean and share of all centres' cost, ranked.
WITH ind AS ({{centre_indicators}}),
g AS (
    SELECT centre_code, sum(total_occ_cost)::DECIMAL(28, 4) AS total, count(*) AS periods
    FROM ind WHERE substr(period_id, 1, 4) = '2024' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, centre_code) AS INTEGER) AS rank, centre_code, total, periods,
       total::DOUBLE / periods AS mean,
       CASE WHEN sum(total) OVER () <> 0 THEN total::DOUBLE / (sum(total) OVER ())::DOUBLE * 100 ELSE 0 END AS share_pct
FROM g
