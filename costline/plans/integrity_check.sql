-- Duplicate keys, orphans and out-of-domain values in the inputs and the posted facts.
WITH posting AS ({{ledger_posting}}),
rates AS ({{fx_rate_load}}),
actual AS (SELECT * FROM posting WHERE outcome = 'ACTUAL')
SELECT check_name, violations, violations = 0 AS passes FROM (
    SELECT 'gl_duplicate_ids' AS check_name,
           coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS violations
    FROM (SELECT glukid, count(*) AS n FROM gl_lines GROUP BY 1)
    UNION ALL SELECT 'posted_unknown_centre', count(*) FROM actual
        WHERE centre_code IS NULL OR centre_code NOT IN (SELECT code FROM cost_objects WHERE object_kind = 'CENTRE')
    UNION ALL SELECT 'posted_unknown_category', count(*) FROM actual
        WHERE category_code IS NULL OR category_code NOT IN (SELECT code FROM cost_objects WHERE object_kind = 'CATEGORY')
    UNION ALL SELECT 'rule_unknown_target', count(*) FROM mapping_rules
        WHERE trim(target_code) NOT IN (SELECT code FROM cost_objects)
    UNION ALL SELECT 'allocation_unknown_centre', count(*) FROM allocation_rules
        WHERE source_code NOT IN (SELECT code FROM cost_objects) OR destination_code NOT IN (SELECT code FROM cost_objects)
    UNION ALL SELECT 'allocation_pct_out_of_range', count(*) FROM allocation_rules
        WHERE allocation_pct <= 0 OR allocation_pct > 100
    UNION ALL SELECT 'fx_rate_not_positive', count(*) FROM rates WHERE NOT coalesce(rate > 0, false)
    UNION ALL SELECT 'budget_missing_id', count(*) FROM budget_lines
        WHERE source_row_id IS NULL OR {{strip:source_row_id}} = ''
    UNION ALL SELECT 'alert_unknown_severity', count(*) FROM alert_rules
        WHERE severity NOT IN ('CRITICAL', 'PRIORITY_REVIEW', 'WARNING', 'DATA_QUALITY')
    UNION ALL SELECT 'cost_objects_bad_class', count(*) FROM cost_objects
        WHERE (object_kind = 'CENTRE' AND class NOT IN ('SSC', 'OCC', 'POOL'))
           OR (object_kind = 'CATEGORY' AND class NOT IN ('DIRECT_COST', 'INDIRECT_COST', 'REVENUE'))
)
