-- English display labels, falling back to the base label when the translation is missing.
SELECT code, object_kind, CASE WHEN name_en IS NULL OR name_en = '' THEN name ELSE name_en END AS display_name,
       CASE WHEN object_kind = 'SERVICE' AND NOT (class_detail IS NULL OR class_detail = '') THEN class_detail
            ELSE class END AS display_class
FROM cost_objects
