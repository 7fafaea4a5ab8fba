-- Total, yearly mean, first-to-last change and best and worst year for net result and for charges.
WITH v AS ({{reporting_views}}),
yearly AS (
    SELECT year AS y, 'net_result' AS measure, sum(service_net_position) AS x FROM v GROUP BY 1
    UNION ALL SELECT year, 'charges', sum(total_attributed_cost) FROM v GROUP BY 1
),
g AS (
    SELECT measure, sum(x)::DECIMAL(28, 4) AS total, count(*) AS years, min(y) AS first_year, max(y) AS last_year,
           arg_min(x, y) AS first_value, arg_max(x, y) AS last_value,
           (SELECT y2.y FROM yearly y2 WHERE y2.measure = yy.measure ORDER BY y2.x DESC, y2.y LIMIT 1) AS hi,
           (SELECT y2.y FROM yearly y2 WHERE y2.measure = yy.measure ORDER BY y2.x ASC, y2.y LIMIT 1) AS lo
    FROM yearly yy GROUP BY measure
)
SELECT measure, total, total::DOUBLE / years AS yearly_mean, CAST(first_year AS INTEGER) AS first_year,
       CAST(last_year AS INTEGER) AS last_year,
       CASE WHEN first_value = 0 THEN 0 ELSE (last_value - first_value)::DOUBLE / abs(first_value)::DOUBLE * 100 END
           AS variation_pct,
       CAST(CASE WHEN measure = 'net_result' THEN hi ELSE lo END AS INTEGER) AS best_year,
       CAST(CASE WHEN measure = 'net_result' THEN lo ELSE hi END AS INTEGER) AS worst_year
FROM g
