-- Four steps from 2024 revenue to net result.
WITH t AS ({{executive_totals}})
SELECT 1 AS step, 'revenue' AS label, revenue AS amount FROM t
UNION ALL SELECT 2, 'direct_cost', (-direct_cost)::DECIMAL(28, 4) FROM t
UNION ALL SELECT 3, 'indirect_cost', (-indirect_cost)::DECIMAL(28, 4) FROM t
UNION ALL SELECT 4, 'net', net FROM t
