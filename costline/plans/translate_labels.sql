-- French and English labels for each non-empty family, subfamily and account, unmapped text kept.
WITH norm AS ({{normalise_measure}}),
vals AS (
    SELECT DISTINCT kind, value FROM (
        SELECT 'FAMILY' AS kind, family AS value FROM norm WHERE family <> ''
        UNION ALL SELECT 'SUBFAMILY', subfamily FROM norm WHERE subfamily <> ''
        UNION ALL SELECT 'ACCOUNT', account FROM norm WHERE account <> ''
    )
),
labels AS (
    SELECT * FROM (
        SELECT upper({{strip:label_kind}}) AS kind, upper({{strip:source_key}}) AS k, {{strip:label_fr}} AS fr,
               {{strip:label_en}} AS en,
               row_number() OVER (PARTITION BY upper({{strip:label_kind}}), upper({{strip:source_key}})
                                  ORDER BY {{strip:target_code}} DESC NULLS LAST, {{strip:label_fr}} DESC NULLS LAST,
                                           {{strip:label_en}} DESC NULLS LAST) AS rn
        FROM view_labels
    ) WHERE rn = 1
)
SELECT v.kind, v.value, coalesce(nullif(l.fr, ''), v.value) AS label_fr, coalesce(nullif(l.en, ''), v.value) AS label_en
FROM vals v LEFT JOIN labels l ON l.kind = v.kind AND l.k = upper(v.value)
