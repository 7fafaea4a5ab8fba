-- Every current alert with its recommended action, ranked by severity for follow-up.
WITH centre AS ({{centre_alerts}}),
service AS ({{service_alerts}}),
alerts AS (SELECT DISTINCT * FROM (SELECT * FROM centre UNION ALL SELECT * FROM service))
SELECT CAST(CASE a.severity WHEN 'CRITICAL' THEN 1 WHEN 'PRIORITY_REVIEW' THEN 2 WHEN 'WARNING' THEN 3
                            WHEN 'DATA_QUALITY' THEN 4 ELSE 5 END AS INTEGER) AS severity_rank,
       a.severity, a.period_id, a.entity_type, a.entity_code, a.rule_name, a.indicator_value, r.recommended_action,
       r.escalation_path, r.priority_class, r.response_timeframe
FROM alerts a LEFT JOIN alert_rules r ON r.rule_name = a.rule_name
ORDER BY severity_rank, period_id, entity_code, rule_name
