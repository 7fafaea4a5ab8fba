-- Lines that could not be posted, as data-quality issues with their first failing reason.
WITH posting AS ({{ledger_posting}}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY glukid ORDER BY glupmj DESC, glupmt DESC) AS rn
        FROM gl_lines WHERE {{strip:gllt}} = 'AA'
    ) WHERE rn = 1
)
SELECT 'ERP_GL' AS source_system, p.source_row_id, p.reason AS issue_type, 'ERROR' AS severity,
       coalesce({{strip:l.glmcu}}, '') AS business_unit, coalesce({{strip:l.globj}}, '') AS object_account,
       coalesce({{strip:l.glsub}}, '') AS subsidiary, p.source_currency, p.transaction_date
FROM posting p JOIN latest l ON CAST(l.glukid AS VARCHAR) = p.source_row_id
WHERE p.outcome = 'REJECTED'
