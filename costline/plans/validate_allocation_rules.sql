-- Percent total per allocation source, whether it is within 0.001 of 100, and whether a run may proceed.
WITH totals AS (
    SELECT phase, source_code, sum(allocation_pct)::DECIMAL(12, 4) AS total_pct
    FROM (SELECT DISTINCT * FROM allocation_rules) GROUP BY 1, 2
)
SELECT phase, source_code, total_pct, abs(total_pct - 100) <= 0.001 AS passes,
       bool_and(abs(total_pct - 100) <= 0.001) OVER () AS run_allowed
FROM totals
