-- Allocation detail from pre-allocated extracts: direct rows per centre and service, indirect rows from the pool.
WITH facts AS ({{build_view_facts}}),
rows AS (
    SELECT centre_code AS source_occ, service_code AS destination_psl, period_id,
           sum(amount_base)::DECIMAL(28, 4) AS d, 0::DECIMAL(28, 4) AS i
    FROM facts WHERE measure_type = 'DIRECT_ALLOCATION' GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'POOL-INDIRECT', service_code, period_id, 0::DECIMAL(28, 4), sum(amount_base)::DECIMAL(28, 4)
    FROM facts WHERE measure_type = 'INDIRECT_ALLOCATION' GROUP BY 2, 3
)
SELECT source_occ, destination_psl, period_id, 'PREALLOCATED_VIEW' AS driver_code, 100::DECIMAL(7, 4) AS allocation_pct,
       d AS direct_allocated_cost, i AS indirect_allocated_cost, (d + i)::DECIMAL(28, 4) AS total_allocated_cost,
       'GBP' AS currency_code
FROM rows
