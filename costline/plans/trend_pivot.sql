-- Year by member grid of the annual trend with gaps as 0, stacked values floored at 0 and signed year totals.
WITH t AS ({{annual_trend}}),
ym AS (SELECT reporting_year, member, sum(value) AS value FROM t GROUP BY 1, 2),
grid AS (SELECT y.reporting_year, m.member FROM (SELECT DISTINCT reporting_year FROM ym) y,
                                               (SELECT DISTINCT member FROM ym) m)
SELECT g.reporting_year, g.member, coalesce(ym.value, 0)::DECIMAL(28, 4) AS value,
       greatest(coalesce(ym.value, 0), 0)::DECIMAL(28, 4) AS stacked_value,
       (sum(coalesce(ym.value, 0)) OVER (PARTITION BY g.reporting_year))::DECIMAL(28, 4) AS year_total
FROM grid g LEFT JOIN ym USING (reporting_year, member)
