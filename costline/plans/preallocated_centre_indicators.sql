-- Centre indicators from pre-allocated extracts: centre cost as direct cost, no overhead, other measures unknown.
WITH facts AS ({{build_view_facts}})
SELECT centre_code, period_id, sum(amount_base)::DECIMAL(28, 4) AS total_direct_cost,
       NULL::DECIMAL(28, 4) AS budget_direct, 0::DECIMAL(28, 4) AS allocated_ssc_cost,
       sum(amount_base)::DECIMAL(28, 4) AS total_occ_cost, NULL::DECIMAL(28, 4) AS cost_variance_abs,
       NULL::DOUBLE AS cost_variance_pct, NULL::DOUBLE AS overhead_share_pct, NULL::DOUBLE AS top_cost_category_share,
       NULL::DOUBLE AS budget_consumption_ytd, 'GBP' AS currency_code
FROM facts WHERE measure_type = 'COST_CENTRE_COST' GROUP BY 1, 2
