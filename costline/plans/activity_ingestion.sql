-- Activity volumes: latest reload per id, rejected with the first failing reason.
WITH clean AS (
    SELECT {{strip:source_system}} AS source_system, nullif({{strip:source_row_id}}, '') AS source_row_id,
           upper({{strip:service_code}}) AS service_code, {{strip:period_id}} AS period_id,
           try_cast({{strip:volume_units}} AS DECIMAL(18, 4)) AS volume_units, {{strip:unit_name}} AS unit_name,
           loaded_at
    FROM activity_lines
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_system, source_row_id
                                     ORDER BY loaded_at DESC, volume_units DESC NULLS LAST, service_code NULLS FIRST,
                                              period_id NULLS FIRST, unit_name NULLS FIRST) AS rn
        FROM clean WHERE source_row_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT source_system, source_row_id,
       CASE WHEN reason IS NULL THEN 'LOADED' ELSE 'REJECTED' END AS outcome, reason, service_code, period_id,
       volume_units, unit_name
FROM (
    SELECT l.*, CASE WHEN s.code IS NULL THEN 'UNKNOWN_SERVICE'
                     WHEN NOT coalesce(regexp_matches(l.period_id, '^\d{4}-(0[1-9]|1[0-2])$')
                                       AND l.period_id BETWEEN '2018-01' AND '2025-12', false) THEN 'PERIOD_NOT_CONFIGURED'
                     WHEN l.volume_units IS NULL OR l.volume_units < 0 THEN 'INVALID_VOLUME' END AS reason
    FROM latest l
    LEFT JOIN (SELECT DISTINCT code FROM cost_objects WHERE object_kind = 'SERVICE') s ON s.code = l.service_code
)
