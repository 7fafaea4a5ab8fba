-- Outcome of every staged actuals line of 2018-2025: posted, rejected by posting, or invalid date or amount.
WITH posting AS ({{ledger_posting}}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY glukid ORDER BY glupmj DESC, glupmt DESC) AS rn
        FROM gl_lines WHERE {{strip:gllt}} = 'AA'
    ) WHERE rn = 1
),
dated AS (
    SELECT *, CASE WHEN gldgj > 0 THEN (make_date(1900 + gldgj // 1000, 1, 1)
                                        + to_days(CAST(gldgj % 1000 - 1 AS INTEGER)))::DATE END AS d
    FROM latest
)
SELECT p.source_row_id, p.outcome, p.reason, p.period_id, p.category_code, p.centre_code, p.service_code, p.amount_base
FROM posting p JOIN dated l ON CAST(l.glukid AS VARCHAR) = p.source_row_id
WHERE l.d BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
UNION ALL
SELECT CAST(glukid AS VARCHAR), 'REJECTED',
       CASE WHEN gldgj IS NULL OR gldgj <= 0 THEN 'INVALID_DATE' ELSE 'INVALID_AMOUNT' END,
       NULL, NULL, NULL, NULL, NULL::DECIMAL(18, 4)
FROM dated
WHERE gldgj IS NULL OR gldgj <= 0 OR (glaa IS NULL AND d BETWEEN DATE '2018-01-01' AND DATE '2025-12-31')
