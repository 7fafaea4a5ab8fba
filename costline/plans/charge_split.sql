-- 2024 direct and received indirect cost per centre in long form, with kind totals, centre count and shares.
WITH s AS ({{centre_summary}}),
long AS (
    SELECT centre_code, 'direct' AS cost_kind, coalesce(total_direct_cost, 0)::DECIMAL(28, 4) AS amount FROM s
    UNION ALL SELECT centre_code, 'indirect', coalesce(allocated_ssc_cost, 0)::DECIMAL(28, 4) FROM s
),
k AS (SELECT cost_kind, sum(amount) AS kind_total, count(*) AS centre_count FROM long GROUP BY 1),
pos AS (SELECT sum(kind_total) FILTER (WHERE kind_total > 0) AS p FROM k)
SELECT l.centre_code, l.cost_kind, l.amount, k.kind_total::DECIMAL(28, 4) AS kind_total, k.centre_count,
       CASE WHEN k.kind_total > 0 AND pos.p <> 0 THEN k.kind_total::DOUBLE / pos.p::DOUBLE * 100 END AS share_pct
FROM long l JOIN k USING (cost_kind), pos
