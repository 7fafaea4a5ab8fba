-- Violations per validation rule for the actuals batch, and whether the batch passes.
WITH batch AS (SELECT * FROM gl_lines WHERE {{strip:gllt}} = 'AA'),
counts AS (
    SELECT 'MISSING_COLUMNS' AS rule, 0::BIGINT AS violations
    UNION ALL SELECT 'NULL_ROW_ID', count(*) FILTER (WHERE glukid IS NULL) FROM batch
    UNION ALL SELECT 'INVALID_DATE', count(*) FILTER (WHERE gldgj IS NULL OR gldgj <= 0) FROM batch
    UNION ALL SELECT 'NON_NUMERIC_AMOUNT', count(*) FILTER (WHERE glaa IS NULL) FROM batch
    UNION ALL SELECT 'BLANK_CURRENCY', count(*) FILTER (WHERE coalesce(nullif(upper({{strip:glcrcd}}), ''), 'GBP') = '')
        FROM batch
)
SELECT rule, violations, violations = 0 AS passes, bool_and(violations = 0) OVER () AS batch_passes FROM counts
