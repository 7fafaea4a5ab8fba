-- Internal service code and names for each extract (category, product) pair.
WITH norm AS ({{normalise_measure}}),
pairs AS (
    SELECT DISTINCT service_category, source_service_name FROM norm
    WHERE measure_type IN ('DIRECT_ALLOCATION', 'INDIRECT_ALLOCATION', 'SERVICE_REVENUE')
),
labels AS (
    SELECT * FROM (
        SELECT upper({{strip:source_key}}) AS k1, upper({{strip:source_key2}}) AS k2, {{strip:target_code}} AS t,
               {{strip:label_fr}} AS fr, {{strip:label_en}} AS en, {{strip:group_fr}} AS gfr, {{strip:group_en}} AS gen,
               row_number() OVER (PARTITION BY upper({{strip:source_key}}), upper({{strip:source_key2}})
                                  ORDER BY {{strip:target_code}} DESC NULLS LAST, {{strip:label_fr}} DESC NULLS LAST,
                                           {{strip:label_en}} DESC NULLS LAST) AS rn
        FROM view_labels WHERE upper({{strip:label_kind}}) = 'SERVICE'
    ) WHERE rn = 1
),
named AS (
    SELECT p.service_category, p.source_service_name,
           coalesce(nullif(l.t, ''), 'PSL-' || {{code:p.service_category || '-' || p.source_service_name}}) AS service_code,
           coalesce(nullif(l.fr, ''), p.source_service_name) AS service_name,
           coalesce(nullif(l.gfr, ''), p.service_category) AS category_name, l.en, l.gen
    FROM pairs p LEFT JOIN labels l ON l.k1 = upper(p.service_category) AND l.k2 = upper(p.source_service_name)
)
SELECT service_category, source_service_name, service_code, service_name, category_name,
       coalesce(nullif(en, ''), service_name) AS service_name_en, coalesce(nullif(gen, ''), category_name) AS category_name_en
FROM named
