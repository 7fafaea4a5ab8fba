-- Internal centre code and names for each extract centre code, plus the indirect cost pool.
WITH norm AS ({{normalise_measure}}),
names AS (
    SELECT source_cost_centre_code AS code,
           min(CASE WHEN measure_type = 'COST_CENTRE_COST' AND source_cost_centre_name <> ''
                    THEN source_cost_centre_name END) AS source_name
    FROM norm WHERE measure_type IN ('DIRECT_ALLOCATION', 'COST_CENTRE_COST') GROUP BY 1
),
labels AS (
    SELECT * FROM (
        SELECT upper({{strip:source_key}}) AS k, {{strip:target_code}} AS t, {{strip:label_fr}} AS fr,
               {{strip:label_en}} AS en,
               row_number() OVER (PARTITION BY upper({{strip:source_key}})
                                  ORDER BY {{strip:target_code}} DESC NULLS LAST, {{strip:label_fr}} DESC NULLS LAST,
                                           {{strip:label_en}} DESC NULLS LAST) AS rn
        FROM view_labels WHERE upper({{strip:label_kind}}) = 'CENTRE'
    ) WHERE rn = 1
),
centres AS (
    SELECT n.code AS source_cost_centre_code,
           coalesce(nullif(l.t, ''), 'OCC-' || {{code:n.code}}) AS centre_code,
           coalesce(nullif(l.fr, ''), coalesce(n.source_name, n.code)) AS centre_name,
           l.en
    FROM names n LEFT JOIN labels l ON l.k = upper(n.code)
)
SELECT source_cost_centre_code, centre_code, centre_name, coalesce(nullif(en, ''), centre_name) AS centre_name_en,
       'OCC' AS tier
FROM centres
UNION ALL SELECT 'POOL-INDIRECT', 'POOL-INDIRECT', 'Indirect cost pool', 'Indirect cost pool', 'POOL'
