-- For each non-base currency and ledger date: the latest rate to GBP on or before it, its age and status.
WITH rates AS ({{fx_rate_load}}),
points AS (
    SELECT currency, rate_date, rate, provider FROM (
        SELECT from_currency AS currency, rate_date, rate, provider,
               row_number() OVER (PARTITION BY from_currency, rate_date ORDER BY loaded_at DESC, provider ASC) AS rn
        FROM rates WHERE to_currency = 'GBP' AND from_currency <> 'GBP'
    ) WHERE rn = 1
),
probes AS (
    SELECT DISTINCT coalesce(nullif(upper({{strip:glcrcd}}), ''), 'GBP') AS currency,
           (make_date(1900 + gldgj // 1000, 1, 1) + to_days(CAST(gldgj % 1000 - 1 AS INTEGER)))::DATE AS probe_date
    FROM gl_lines WHERE gldgj > 0
)
SELECT p.currency, p.probe_date, r.rate_date, r.rate, r.provider,
       CAST(datediff('day', r.rate_date, p.probe_date) AS INTEGER) AS age_days,
       CASE WHEN r.rate_date IS NULL THEN 'MISSING' WHEN datediff('day', r.rate_date, p.probe_date) <= 400 THEN 'OK'
            ELSE 'STALE' END AS status
FROM probes p ASOF LEFT JOIN points r ON p.currency = r.currency AND p.probe_date >= r.rate_date
WHERE p.currency <> 'GBP'
