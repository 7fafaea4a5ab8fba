-- Every distinct extract label with its stable code (accents folded to ASCII, hashed when long).
WITH labels AS (
    SELECT DISTINCT label FROM (
        SELECT {{strip:code_cc}} AS label FROM view_rows WHERE code_cc IS NOT NULL
        UNION ALL SELECT {{strip:categorie}} FROM view_rows WHERE categorie IS NOT NULL
        UNION ALL SELECT {{strip:produit_fini}} FROM view_rows WHERE produit_fini IS NOT NULL
        UNION ALL SELECT {{strip:famille}} FROM view_rows WHERE famille IS NOT NULL
        UNION ALL SELECT {{strip:sous_famille}} FROM view_rows WHERE sous_famille IS NOT NULL
        UNION ALL SELECT {{strip:categorie}} || '-' || {{strip:produit_fini}} FROM view_rows
            WHERE categorie IS NOT NULL AND produit_fini IS NOT NULL
    )
),
base AS (
    SELECT label, coalesce(nullif(regexp_replace(regexp_replace(upper(strip_accents(label)), '[^A-Z0-9]+', '-', 'g'),
                                                 '^-+|-+$', '', 'g'), ''), 'UNMAPPED') AS code
    FROM labels
)
SELECT label, CASE WHEN length(code) > 26 THEN substr(code, 1, 19) || '-' || upper(substr(sha1(label), 1, 6))
                   ELSE code END AS code
FROM base
