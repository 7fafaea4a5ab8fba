-- Clean dated mapping rules: one row per null-safe rule key, the highest line number winning.
SELECT rule_kind, source_system, company_code, business_unit, object_account, subsidiary, valid_from, valid_to,
       target_code, target_nature, sign_multiplier, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY rule_kind, source_system, company_code, business_unit, object_account,
                                              subsidiary, valid_from ORDER BY line_no DESC) AS rn
    FROM (
        SELECT upper({{strip:rule_kind}}) AS rule_kind,
               {{strip:source_system}} AS source_system,
               {{strip:company_code}} AS company_code,
               CASE WHEN upper({{strip:rule_kind}}) = 'SERVICE'
                    THEN coalesce(nullif({{strip:business_unit}}, ''), '*') ELSE {{strip:business_unit}} END AS business_unit,
               {{strip:object_account}} AS object_account,
               coalesce(nullif({{strip:subsidiary}}, ''), '*') AS subsidiary,
               valid_from, valid_to,
               {{strip:target_code}} AS target_code,
               CASE WHEN upper({{strip:rule_kind}}) = 'ACCOUNT' THEN upper({{strip:target_nature}}) END AS target_nature,
               CASE WHEN upper({{strip:rule_kind}}) = 'ACCOUNT'
                    THEN coalesce(try_cast({{strip:sign_multiplier}} AS DECIMAL(9, 4)), 1)::DECIMAL(9, 4) END AS sign_multiplier,
               line_no
        FROM mapping_rules
    )
)
WHERE rn = 1
