-- Every staged amount converted into USD at its date: identity, direct, inverse or cross rate through GBP.
WITH staged AS ({{staged_ledger}}),
rates AS ({{fx_rate_load}}),
points AS (
    SELECT currency, rate_date, rate, provider FROM (
        SELECT from_currency AS currency, rate_date, rate, provider,
               row_number() OVER (PARTITION BY from_currency, rate_date ORDER BY loaded_at DESC, provider ASC) AS rn
        FROM rates WHERE to_currency = 'GBP' AND from_currency <> 'GBP'
    ) WHERE rn = 1
),
lines AS (SELECT *, 'USD' AS target FROM staged WHERE amount_source IS NOT NULL),
src AS (
    SELECT l.source_row_id, p.rate, p.rate_date, p.provider
    FROM lines l ASOF LEFT JOIN points p ON l.source_currency = p.currency AND l.transaction_date >= p.rate_date
),
tgt AS (
    SELECT l.source_row_id, p.rate, p.rate_date, p.provider
    FROM lines l ASOF LEFT JOIN points p ON l.target = p.currency AND l.transaction_date >= p.rate_date
),
legs AS (
    SELECT l.*,
           CASE WHEN l.source_currency = 'GBP' THEN 1::DECIMAL(18, 10)
                WHEN datediff('day', s.rate_date, l.transaction_date) <= 400 THEN s.rate END AS rs,
           CASE WHEN l.source_currency = 'GBP' THEN l.transaction_date ELSE s.rate_date END AS ds,
           CASE WHEN l.source_currency = 'GBP' THEN 'IDENTITY' ELSE s.provider END AS ps,
           CASE WHEN datediff('day', t.rate_date, l.transaction_date) <= 400 THEN t.rate END AS rt,
           t.rate_date AS dt, t.provider AS pt
    FROM lines l JOIN src s USING (source_row_id) JOIN tgt t USING (source_row_id)
),
conv AS (
    SELECT *,
           CASE WHEN source_currency = target THEN 1::DECIMAL(18, 10)
                WHEN source_currency = 'GBP' THEN round(1::DECIMAL(18, 10) / rt, 10)::DECIMAL(18, 10)
                ELSE round(rs / rt, 10)::DECIMAL(18, 10) END AS rate,
           CASE WHEN source_currency = target THEN transaction_date
                WHEN source_currency = 'GBP' THEN dt ELSE least(ds, dt) END AS rd,
           CASE WHEN source_currency = target THEN 'IDENTITY'
                WHEN source_currency = 'GBP' THEN pt ELSE ps || '|' || pt END AS pr
    FROM legs
)
SELECT source_row_id, source_currency, target AS target_currency, amount_source, rate,
       CASE WHEN rate IS NOT NULL THEN rd END AS rate_date, CASE WHEN rate IS NOT NULL THEN pr END AS provider,
       round(amount_source::DECIMAL(28, 4) * rate, 4)::DECIMAL(18, 4) AS amount_target,
       CASE WHEN rate IS NULL THEN 'FX_RATE_MISSING' ELSE 'OK' END AS status
FROM conv
