-- Per extract measure: rows extracted, valid, loaded and rejected, and the load status.
WITH parsed AS ({{parse_view_rows}}),
fp AS ({{fingerprint_facts}}),
facts AS ({{build_view_facts}}),
measures AS (SELECT unnest(['DIRECT_ALLOCATION', 'INDIRECT_ALLOCATION', 'COST_CENTRE_COST', 'SERVICE_REVENUE'])
             AS measure_type),
counts AS (
    SELECT measure_type, count(*) AS ext,
           count(*) FILTER (WHERE reporting_year IS NOT NULL AND amount_source IS NOT NULL
               AND NOT (measure_type = 'DIRECT_ALLOCATION' AND (source_cost_centre_code = '' OR source_service_name = ''))
               AND NOT (measure_type IN ('INDIRECT_ALLOCATION', 'SERVICE_REVENUE') AND source_service_name = '')
               AND NOT (measure_type = 'COST_CENTRE_COST' AND source_cost_centre_code = '')) AS val
    FROM parsed GROUP BY 1
),
loaded AS (SELECT measure_type, count(*) AS n FROM facts GROUP BY 1),
repeats AS (SELECT measure_type, count(*) FILTER (WHERE is_repeat) AS r FROM fp GROUP BY 1)
SELECT m.measure_type, coalesce(c.ext, 0) AS rows_extracted, coalesce(c.val, 0) AS rows_valid,
       coalesce(l.n, 0) AS rows_loaded, (coalesce(c.ext, 0) - coalesce(c.val, 0) + coalesce(r.r, 0)) AS rows_rejected,
       CASE WHEN EXISTS (SELECT 1 FROM ({{fx_coverage_gaps}})) THEN 'FAILED'
            WHEN coalesce(c.ext, 0) - coalesce(c.val, 0) + coalesce(r.r, 0) = 0 THEN 'SUCCESS'
            ELSE 'PARTIAL_SUCCESS' END AS status
FROM measures m LEFT JOIN counts c USING (measure_type) LEFT JOIN loaded l USING (measure_type)
LEFT JOIN repeats r USING (measure_type)
